-- Each non-empty link's distinct skills, trimmed and in lower case.
SELECT DISTINCT job_link, lower(trim(skill, ' ')) AS skill
FROM listed_items
WHERE job_link <> '' AND trim(skill, ' ') <> ''
