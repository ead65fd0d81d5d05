SELECT c.id, c.name, s.productCode IS NOT NULL AS hasSales,
       CAST(coalesce(s.n, 0) AS BIGINT) AS transactionsCount,
       CAST(coalesce(s.total, 0) AS BIGINT) AS totalSales,
       s.lastDate
FROM catalogue c LEFT JOIN (
    SELECT productCode, count(*) AS n, sum(quantity) AS total, max(date) AS lastDate
    FROM sales_ok GROUP BY productCode
) s ON s.productCode = c.id
