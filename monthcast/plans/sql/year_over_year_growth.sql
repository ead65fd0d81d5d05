selected AS (
    SELECT id FROM catalogue
    WHERE id IN (SELECT productCode FROM homologations_ok WHERE lower(vehicle.brand) = lower('Velora'))
),
m AS (
    SELECT productCode, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS monthNum,
           CAST(sum(quantity) AS BIGINT) AS totalSales
    FROM sales_ok
    WHERE starts_with(lower(nutsCode), lower('it')) AND date <= DATE '2017-06-30'
      AND productCode IN (SELECT id FROM selected)
    GROUP BY ALL
)
SELECT a.productCode, a.year, a.monthNum, a.totalSales, coalesce(b.totalSales, 0) AS previousTotal,
       CASE WHEN coalesce(b.totalSales, 0) <> 0 THEN (a.totalSales - b.totalSales) / b.totalSales END AS growth
FROM m a LEFT JOIN m b ON b.productCode = a.productCode AND b.year = a.year - 1 AND b.monthNum = a.monthNum
