-- What each contacted customer spent in the 30 days after their first contact of a campaign.
-- uses: clean_sales
WITH contacts AS (
    SELECT * FROM campaign_contacts
    WHERE customer_id IS NOT NULL AND offer IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY campaign, customer_id ORDER BY sent_at, contact_id) = 1
)
SELECT campaign, offer, round(coalesce(sum(line_revenue), 0), 4) AS spend
FROM contacts
LEFT JOIN clean_sales ON clean_sales.customer_id = contacts.customer_id
                     AND invoice_date >= sent_at AND invoice_date < sent_at + INTERVAL 30 DAY
GROUP BY campaign, offer, contacts.customer_id
