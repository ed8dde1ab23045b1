SELECT * FROM level_items
QUALIFY row_number() OVER (PARTITION BY job_level ORDER BY skill_count DESC, skill) <= 5
