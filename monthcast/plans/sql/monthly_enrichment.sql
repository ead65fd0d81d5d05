SELECT e.sellerID, n.monthNum,
       CAST(coalesce(f.n, 0) AS BIGINT) AS transactionsCount,
       CAST(coalesce(f.total, 0) AS BIGINT) AS totalSales,
       CAST(coalesce(f.products, 0) AS BIGINT) AS productCount
FROM (SELECT DISTINCT sellerID FROM sales_ok WHERE sellerID IS NOT NULL) e
CROSS JOIN month_names n
LEFT JOIN (
    SELECT sellerID, CAST(month(date) AS INTEGER) AS monthNum, count(*) AS n, sum(quantity) AS total,
           count(DISTINCT productCode) AS products
    FROM sales_ok WHERE date <= DATE '2017-06-30' GROUP BY ALL
) f ON f.sellerID = e.sellerID AND f.monthNum = n.monthNum
