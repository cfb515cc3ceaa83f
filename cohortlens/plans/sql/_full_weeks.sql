SELECT DISTINCT practice_id, iso_year, iso_week FROM practice_usage
WHERE NOT is_part_week AND iso_year * 100 + iso_week >= 201901
