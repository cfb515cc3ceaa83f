-- uses: pairs
SELECT source, practice_id FROM pairs
