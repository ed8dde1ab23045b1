-- The lines of both deliveries; "fields" holds the unquoted values of a well-quoted line.
SELECT dataset, file_name, line_text,
    line_no = min(line_no) OVER (PARTITION BY dataset, file_name) AS is_header,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-3], '""', '"') ELSE left(field, -1) END
        FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')
    ] END AS fields
FROM (
    SELECT 'postings' AS dataset, * FROM posting_csv_lines
    UNION ALL
    SELECT 'skills', * FROM skill_csv_lines
)
