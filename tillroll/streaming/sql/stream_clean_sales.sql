-- uses: feed_sales
SELECT * EXCLUDE (on_time) FROM feed_sales
