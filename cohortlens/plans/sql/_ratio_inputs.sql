-- uses: full_weeks, practice_week
SELECT f.practice_id, f.iso_year, f.iso_week, p.InhaledRelievers AS relievers, p.Preventers AS preventers,
       p.sd_network, coalesce(p.sd_rest, p.sd_network) AS sd_rest, true AS reporting
FROM full_weeks f JOIN practice_week p USING (practice_id, iso_year, iso_week)
UNION ALL
SELECT f.practice_id, f.iso_year, f.iso_week, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE),
       w.sd, false
FROM full_weeks f
JOIN (SELECT iso_year, iso_week, max(sd_network) AS sd FROM practice_week GROUP BY iso_year, iso_week) w
  USING (iso_year, iso_week)
WHERE NOT EXISTS (SELECT 1 FROM practice_week p WHERE p.practice_id = f.practice_id
                    AND p.iso_year = f.iso_year AND p.iso_week = f.iso_week)
