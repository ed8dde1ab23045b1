-- The items of all skill lists as they were written.
SELECT job_link, unnest(string_split(job_skills.job_skills, ',')) AS skill FROM job_skills
