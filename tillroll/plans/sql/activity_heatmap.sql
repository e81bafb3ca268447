-- uses: clean_sales
WITH counts AS (
    SELECT isodow(invoice_date) AS weekday_no, hour(invoice_date) AS hour_of_day, count(*) AS lines
    FROM clean_sales
    GROUP BY ALL
), grid AS (
    SELECT hour_of_day, unnest(range(1, 8))::INT AS weekday_no FROM (SELECT DISTINCT hour_of_day FROM counts)
)
SELECT grid.weekday_no, dayname(DATE '2023-12-31' + grid.weekday_no) AS weekday_name,
       hour_of_day::INT AS hour_of_day,
       CASE WHEN grid.weekday_no IN (SELECT weekday_no FROM counts) THEN coalesce(lines, 0) END AS line_count
FROM grid LEFT JOIN counts USING (weekday_no, hour_of_day)
