-- uses: scaffold
SELECT practice_id, iso_year, iso_week, measure FROM scaffold
