-- The skills of the links that have at least five, with their number.
SELECT *, count(*) OVER (PARTITION BY job_link) AS size FROM link_skills QUALIFY size >= 5
