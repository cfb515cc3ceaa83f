-- uses: practice_week
SELECT * FROM practice_week WHERE iso_year * 100 + iso_week >= 201901 AND trim(practice_id) <> ''
