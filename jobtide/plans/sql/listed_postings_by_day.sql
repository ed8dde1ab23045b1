WITH spans AS (SELECT search_city, first_date, last_date FROM current_rows WHERE first_date <= last_date),
days AS (SELECT DISTINCT search_city, unnest([first_date, last_date]) AS listing_date FROM spans)
SELECT search_city, listing_date,
    count(*) FILTER (first_date = listing_date) AS started,
    count(*) FILTER (last_date = listing_date) AS ended,
    count(*) AS listed
FROM days JOIN spans USING (search_city)
WHERE listing_date BETWEEN first_date AND last_date
GROUP BY search_city, listing_date
