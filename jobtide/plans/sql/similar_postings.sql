SELECT a.job_link AS link_a, b.job_link AS link_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized_skills a
JOIN sized_skills b
    ON a.skill = b.skill AND a.job_link < b.job_link AND a.size * 5 >= b.size * 4 AND b.size * 5 >= a.size * 4
GROUP BY a.job_link, b.job_link, a.size, b.size
HAVING count(*) * 5 >= (a.size + b.size - count(*)) * 4
