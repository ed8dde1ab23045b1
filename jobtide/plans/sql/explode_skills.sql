SELECT job_link, skill FROM listed_items
