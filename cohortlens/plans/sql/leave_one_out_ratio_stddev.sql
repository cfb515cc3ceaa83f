-- uses: rest_sd
SELECT practice_id, iso_year, iso_week, n_rest, sd_rest FROM rest_sd
