-- uses: ratio_inputs
SELECT practice_id, iso_year, iso_week, relievers, preventers, sd_network, sd_rest FROM ratio_inputs WHERE NOT reporting
