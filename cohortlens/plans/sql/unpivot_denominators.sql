-- uses: denominators
SELECT practice_id, iso_year, iso_week, name, value FROM denominators
