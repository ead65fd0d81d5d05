selected AS (
    SELECT id FROM catalogue
    WHERE id IN (SELECT productCode FROM homologations_ok WHERE lower(vehicle.brand) = lower('Velora'))
),
g AS (
    SELECT CAST(month(date) AS INTEGER) AS monthNum, sum(quantity) AS totalSales, count(*) AS transactionsCount,
           count(DISTINCT productCode) AS productsSold, count(DISTINCT sellerID) AS sellers
    FROM sales_ok
    WHERE starts_with(lower(nutsCode), lower('it')) AND date <= DATE '2017-06-30'
      AND productCode IN (SELECT id FROM selected)
    GROUP BY 1
)
SELECT n.monthNum, CAST(coalesce(g.totalSales, 0) AS BIGINT) AS totalSales,
       CAST(coalesce(g.transactionsCount, 0) AS BIGINT) AS transactionsCount,
       CAST(coalesce(g.productsSold, 0) AS BIGINT) AS productsSold, CAST(coalesce(g.sellers, 0) AS BIGINT) AS sellers
FROM month_names n LEFT JOIN g USING (monthNum)
