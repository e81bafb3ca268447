-- uses: clean_sales
SELECT invoice_date::DATE AS sale_date, hour(invoice_date)::INT AS hour_of_day,
       sum(line_revenue) AS revenue, count(*) AS line_count,
       year(invoice_date)::INT AS sale_year, date_trunc('month', invoice_date)::DATE AS month_start,
       month(invoice_date)::INT AS month_num, (month(invoice_date) = 12)::INT AS is_december,
       (month(invoice_date) >= 10)::INT AS is_q4,
       isodow(invoice_date)::INT AS weekday_no, dayname(invoice_date) AS weekday_name
FROM clean_sales
GROUP BY ALL
