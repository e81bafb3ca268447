-- uses: frequent_itemsets
WITH candidates AS (
    SELECT *, list_filter(stock_codes, lambda code: code <> consequent) AS antecedent
    FROM (SELECT *, unnest(stock_codes) AS consequent FROM frequent_itemsets)
)
SELECT antecedent, consequent, whole.baskets, whole.support,
       whole.baskets / given.baskets AS confidence, whole.baskets / given.baskets / suggested.support AS lift
FROM candidates AS whole
JOIN frequent_itemsets AS given ON given.stock_codes = antecedent
JOIN frequent_itemsets AS suggested ON suggested.stock_codes = [consequent]
WHERE 2 * whole.baskets >= given.baskets
