-- uses: invoice_totals
WITH measured(measure, value) AS (
    SELECT 'revenue', round(revenue, 4) FROM invoice_totals
    UNION ALL SELECT 'total_quantity', total_quantity FROM invoice_totals
    UNION ALL SELECT 'unique_skus', unique_skus FROM invoice_totals
), ranges AS (
    SELECT measure, min(value) AS lo, quantile_cont(value, 0.99) AS hi FROM measured GROUP BY ALL
), counts AS (
    SELECT measure,
           if(hi = lo, 1, least(1 + floor(round(40 * (least(value, hi) - lo) / (hi - lo), 9)), 40)) AS bin_no,
           count(*) AS baskets
    FROM measured JOIN ranges USING (measure)
    GROUP BY ALL
), bins AS (
    SELECT *, unnest(generate_series(1, if(hi = lo, 1, 40))) AS bin_no FROM ranges
)
SELECT measure, bin_no::INT AS bin_no,
       lo + (hi - lo) * (bin_no - 1) / 40 AS bin_low, lo + (hi - lo) * bin_no / 40 AS bin_high,
       coalesce(baskets, 0) AS baskets
FROM bins LEFT JOIN counts USING (measure, bin_no)
