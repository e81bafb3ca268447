-- uses: ledger_and_feed_sales, weekly_decomposition, residual_fences
WITH daily AS (
    SELECT country, invoice_date::DATE AS sale_date, sum(line_revenue) AS sold
    FROM ledger_and_feed_sales
    GROUP BY ALL
), watched AS (
    SELECT country, lower_fence, upper_fence,
           unnest(generate_series((SELECT max(invoice_date)::DATE + 1 FROM clean_sales),
                                  (SELECT max(invoice_date)::DATE FROM stream_clean_sales),
                                  INTERVAL 1 DAY))::DATE AS sale_date
    FROM residual_fences
    WHERE upper_fence - lower_fence > 1e-6
), compared AS (
    SELECT watched.*, coalesce(sold, 0) AS revenue,
           (SELECT coalesce(sum(sold), 0) / 7 FROM daily AS past
            WHERE past.country = watched.country AND watched.sale_date - past.sale_date BETWEEN 1 AND 7)
           + (SELECT coalesce(max(seasonal), 0) FROM weekly_decomposition AS past
              WHERE past.country = watched.country AND isodow(past.sale_date) = isodow(watched.sale_date))
           AS level
    FROM watched LEFT JOIN daily USING (country, sale_date)
)
SELECT country, sale_date, revenue, if(abs(level) < 1e-6, 0, level) AS expected,
       if(abs(revenue - level) < 1e-6, 0, revenue - level) AS residual,
       if(residual > 0, 'High Spike', 'Low Drop') AS anomaly_type
FROM compared
WHERE residual < lower_fence - 1e-6 OR residual > upper_fence + 1e-6
