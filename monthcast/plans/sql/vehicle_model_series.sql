mp AS (
    SELECT DISTINCT vehicle.model AS model, productCode FROM homologations_ok
    WHERE lower(vehicle.brand) = lower('Velora') AND productCode IN (SELECT id FROM products)
),
s AS (
    SELECT productCode, CAST(month(date) AS INTEGER) AS monthNum, quantity FROM sales_ok
    WHERE starts_with(lower(nutsCode), lower('it')) AND date <= DATE '2017-06-30'
      AND productCode IN (SELECT productCode FROM mp)
),
g AS (
    SELECT mp.model, s.monthNum, sum(s.quantity) AS totalSales, count(*) AS transactionsCount,
           count(DISTINCT s.productCode) AS productsSold
    FROM mp JOIN s USING (productCode) GROUP BY 1, 2
)
SELECT m.model, n.monthNum, CAST(coalesce(g.totalSales, 0) AS BIGINT) AS totalSales,
       CAST(coalesce(g.transactionsCount, 0) AS BIGINT) AS transactionsCount,
       CAST(coalesce(g.productsSold, 0) AS BIGINT) AS productsSold
FROM (SELECT DISTINCT model FROM mp) m CROSS JOIN month_names n
LEFT JOIN g ON g.model = m.model AND g.monthNum = n.monthNum
