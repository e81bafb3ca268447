-- uses: clean_sales, cross_sell_rules
WITH best AS (
    SELECT customer_id, consequent AS stock_code, antecedent, confidence, lift, count(*) OVER offer AS matching_rules
    FROM (SELECT customer_id, list(DISTINCT stock_code) AS bought FROM clean_sales GROUP BY customer_id)
    JOIN cross_sell_rules ON list_has_all(bought, antecedent) AND NOT list_contains(bought, consequent)
    WINDOW offer AS (PARTITION BY customer_id, consequent)
    QUALIFY row_number() OVER (offer ORDER BY round(confidence, 9) DESC, len(antecedent), antecedent) = 1
)
SELECT customer_id, stock_code,
       row_number() OVER (PARTITION BY customer_id ORDER BY round(confidence, 9) DESC, stock_code)::INT AS offer_rank,
       antecedent, confidence, lift, matching_rules
FROM best
