-- The accepted records of the skills delivery.
SELECT fields[1] AS job_link, fields[2] AS job_skills
FROM csv_lines
WHERE dataset = 'skills' AND NOT is_header AND line_text <> '' AND fields IS NOT NULL
