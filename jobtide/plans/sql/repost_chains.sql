WITH steps AS (
    SELECT job_link, company, job_title, job_location, first_date,
        first_date - lag(first_date) OVER vacancy > 30 AS opens
    FROM current_rows
    WHERE first_date IS NOT NULL AND company <> '' AND job_title <> '' AND job_location <> ''
    WINDOW vacancy AS (PARTITION BY company, job_title, job_location ORDER BY first_date, job_link)
),
chains AS (
    SELECT *, count(*) FILTER (opens) OVER vacancy AS chain_no
    FROM steps
    WINDOW vacancy AS (PARTITION BY company, job_title, job_location ORDER BY first_date, job_link)
)
SELECT first(job_link ORDER BY chains.first_date, job_link) AS first_link, company, job_title, job_location,
    count(*) AS link_count, min(chains.first_date) AS first_date, max(chains.first_date) AS last_date
FROM chains
GROUP BY company, job_title, job_location, chain_no
HAVING count(*) >= 2
