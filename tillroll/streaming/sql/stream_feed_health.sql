SELECT date_trunc('hour', received_at) AS hour_start,
       count(*) AS messages,
       count(*) FILTER (invoice_no IS NULL OR stock_code IS NULL OR quantity IS NULL
                        OR invoice_date IS NULL OR unit_price IS NULL) AS incomplete_messages,
       count(*) FILTER (received_at > invoice_date + INTERVAL 48 HOUR) AS late_messages,
       max(date_sub('second', invoice_date, received_at)) / 3600 AS max_delay_hours
FROM invoice_feed
GROUP BY ALL
