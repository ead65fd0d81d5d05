-- All eight breakdowns of sales up to 2017-06-30 by country, brand and month of the year.
brand_products AS (
    SELECT DISTINCT lower(h.vehicle.brand) AS brand, c.id FROM homologations_ok h JOIN catalogue c ON c.id = h.productCode
),
scoped AS (
    SELECT CASE WHEN length(nutsCode) >= 2 THEN upper(substr(nutsCode, 1, 2)) END AS country, month(date) AS monthNum, productCode, quantity
    FROM sales_ok WHERE date <= DATE '2017-06-30'
)
SELECT country, CAST(NULL AS VARCHAR) AS brand, monthNum, grouping(country) = 1 AS allCountries, true AS allBrands, grouping(monthNum) = 1 AS allMonths,
       CAST(sum(quantity) AS BIGINT) AS totalSales, count(*) AS transactionsCount, count(DISTINCT productCode) AS productsSold
FROM scoped GROUP BY CUBE (country, monthNum)
UNION ALL
SELECT country, brand, monthNum, grouping(country) = 1, false, grouping(monthNum) = 1,
       CAST(sum(quantity) AS BIGINT), count(*), count(DISTINCT productCode)
FROM scoped LEFT JOIN brand_products ON id = productCode
GROUP BY GROUPING SETS ((country, brand, monthNum), (country, brand), (brand, monthNum), (brand))
