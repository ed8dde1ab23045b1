SELECT *, pair_count * (SELECT count(DISTINCT job_link) FROM link_skills) / (count_a * count_b) AS lift
FROM paired_skills
