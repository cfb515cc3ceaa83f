-- uses: ratio_scopes
SELECT practice_id, iso_year, iso_week, scope, relievers, preventers, sd FROM ratio_scopes
