-- uses: sales_with_guests
SELECT date_trunc('month', invoice_date)::DATE AS month_start,
       count(*) AS line_count, sum(is_guest)::BIGINT AS guest_lines, 100 * avg(is_guest) AS guest_pct,
       sum(line_revenue) AS revenue, sum(line_revenue * is_guest) AS guest_revenue
FROM sales_with_guests
GROUP BY ALL
