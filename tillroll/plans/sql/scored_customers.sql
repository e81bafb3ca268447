-- Customers measured and scored at the latest sale (days_back 0) and at the churn cutoff (days_back 90).
-- uses: clean_sales
WITH seen AS (
    SELECT *, (SELECT max(invoice_date) FROM clean_sales) - to_days(days_back) AS cutoff
    FROM (SELECT *, unnest([0, 90]) AS days_back FROM clean_sales)
), totals AS (
    SELECT days_back, customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
           (date_sub('day', max(invoice_date), max(cutoff)) + 1)::INT AS recency,
           (date_sub('day', min(invoice_date), max(cutoff)) + 1)::INT AS tenure_days,
           count(DISTINCT invoice_no) AS frequency, round(sum(line_revenue), 4) AS monetary
    FROM seen
    WHERE invoice_date <= cutoff
    GROUP BY ALL
), placed AS (
    SELECT *,
           greatest(count(*) OVER (PARTITION BY days_back) - 1, 1) AS others,
           quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) OVER (PARTITION BY days_back) AS edges,
           row_number() OVER (PARTITION BY days_back ORDER BY frequency, customer_id) AS f_place,
           row_number() OVER (PARTITION BY days_back ORDER BY monetary, customer_id) AS m_place
    FROM totals
)
SELECT *,
       (5 - len(list_filter(edges, lambda edge: round(edge, 9) < recency)))::INT AS r_score,
       greatest(ceil(5 * (f_place - 1) / others), 1)::INT AS f_score,
       greatest(ceil(5 * (m_place - 1) / others), 1)::INT AS m_score,
       r_score + f_score + m_score AS rfm_score
FROM placed
