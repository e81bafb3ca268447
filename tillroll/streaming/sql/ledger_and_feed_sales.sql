-- uses: clean_sales, stream_clean_sales
SELECT *, false AS is_new FROM clean_sales
UNION ALL
SELECT *, true FROM stream_clean_sales
