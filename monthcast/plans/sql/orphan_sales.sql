SELECT productCode, count(*) AS transactionsCount, CAST(sum(quantity) AS BIGINT) AS totalSales,
       min(date) AS firstDate, max(date) AS lastDate
FROM sales_ok
WHERE productCode IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.id = sales_ok.productCode)
GROUP BY productCode
