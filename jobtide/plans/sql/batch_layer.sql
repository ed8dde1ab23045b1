WITH items AS (SELECT job_link, unnest(string_split(job_skills, ',')) AS skill FROM delivered_skills)
SELECT 'postings' AS table_name, count(*) AS row_count, NULL::BIGINT AS count_total FROM delivered_postings
UNION ALL
SELECT 'skills', count(*), NULL FROM delivered_skills
UNION ALL
SELECT 'exploded_skills', count(*), NULL FROM items
UNION ALL
SELECT 'years', count(DISTINCT year(first_date)), NULL FROM dated_delivery
UNION ALL
SELECT 'locations', count(DISTINCT job_location), count(*)
FROM delivered_postings WHERE trim(job_location, ' ') <> ''
UNION ALL
SELECT 'countries', count(DISTINCT search_country), count(search_country) FROM delivered_postings
UNION ALL
SELECT 'cities', count(DISTINCT search_city), count(search_city) FROM delivered_postings
UNION ALL
SELECT 'level_companies', count(DISTINCT (job_level, company)), count(*)
FROM delivered_postings WHERE job_level IS NOT NULL AND company IS NOT NULL
UNION ALL
SELECT 'level_skills', count(DISTINCT (job_level, skill)), count(*)
FROM delivered_postings JOIN items USING (job_link) WHERE job_level IS NOT NULL
