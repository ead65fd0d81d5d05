SELECT raw_date AS rawDate, CAST(p_date AS DATE) AS date FROM sales_typed
