-- uses: decomposed_days
SELECT series AS country, sale_date, revenue, trend, seasonal, residual FROM decomposed_days WHERE kind = 'country'
