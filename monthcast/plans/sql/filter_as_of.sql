SELECT * FROM sales_ok WHERE date <= DATE '2017-06-30'
