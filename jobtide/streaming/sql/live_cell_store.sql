SELECT job_link, 'details:' || field_name AS cell_name, field_value AS cell_value FROM latest_values
