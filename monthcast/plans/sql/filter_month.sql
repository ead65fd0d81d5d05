SELECT * FROM sales_ok WHERE month(date) = 2
