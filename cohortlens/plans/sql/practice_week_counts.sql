-- uses: practice_week
SELECT * FROM practice_week
