SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS monthNum FROM sales_ok
