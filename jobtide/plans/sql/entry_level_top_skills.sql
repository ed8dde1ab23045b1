SELECT job_level, skill, skill_count FROM level_items
WHERE job_level = 'Entry level'
ORDER BY skill_count DESC, skill
LIMIT 5
