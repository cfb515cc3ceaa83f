SELECT DISTINCT source, practice_id FROM practice_usage
