-- uses: ratio
SELECT o.practice_id, o.iso_year, o.iso_week, CAST(count(r.ratio) AS BIGINT) AS n_rest,
       round(stddev_samp(r.ratio), 8) AS sd_rest
FROM (SELECT DISTINCT practice_id, iso_year, iso_week FROM ratio) o
LEFT JOIN ratio r ON r.iso_year = o.iso_year AND r.iso_week = o.iso_week AND r.practice_id <> o.practice_id
GROUP BY o.practice_id, o.iso_year, o.iso_week
