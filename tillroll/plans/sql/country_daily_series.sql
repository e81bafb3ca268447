-- uses: decomposed_days
SELECT series AS country, sale_date, revenue, line_count FROM decomposed_days WHERE kind = 'country'
