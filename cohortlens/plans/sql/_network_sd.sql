-- uses: ratio
SELECT iso_year, iso_week, CAST(count(*) AS BIGINT) AS n_ratios, round(stddev_samp(ratio), 8) AS sd_network
FROM ratio GROUP BY iso_year, iso_week
