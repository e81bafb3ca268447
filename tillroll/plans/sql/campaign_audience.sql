-- uses: clean_sales
SELECT contact_id, campaign, contact.customer_id, offer, sent_at,
       date_sub('day', max(invoice_date), sent_at)::INT AS recency, count(DISTINCT invoice_no) AS frequency,
       round(coalesce(sum(line_revenue), 0), 4) AS monetary,
       date_sub('day', min(invoice_date), sent_at)::INT AS tenure_days, (recency > 90)::INT AS churned
FROM campaign_contacts AS contact
LEFT JOIN clean_sales AS sale ON sale.customer_id = contact.customer_id AND invoice_date < sent_at
GROUP BY contact_id, campaign, contact.customer_id, offer, sent_at
