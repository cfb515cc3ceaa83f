-- uses: latest
SELECT run_name AS source, run_kind AS source_type,
       CASE WHEN run_kind = 'bulk' THEN iso_year_week ELSE (SELECT year_week FROM latest) END AS load_week,
       CASE WHEN run_kind = 'bulk' THEN 0 ELSE 1 END AS late
FROM extract_runs WHERE run_kind IN ('bulk', 'differential')
