-- uses: network_sd
SELECT iso_year, iso_week, n_ratios, sd_network FROM network_sd
