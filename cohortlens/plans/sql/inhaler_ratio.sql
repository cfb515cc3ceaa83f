-- uses: ratio
SELECT practice_id, patient_id, iso_year, iso_week, CAST(relievers AS BIGINT) AS relievers, CAST(preventers AS BIGINT) AS preventers, ratio FROM ratio
