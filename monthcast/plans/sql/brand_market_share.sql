-- Brand Velora's share of catalogue net units per country and month of the year, up to 2017-06-30.
selected AS (
    SELECT id FROM catalogue
    WHERE id IN (SELECT productCode FROM homologations_ok WHERE lower(vehicle.brand) = lower('Velora'))
),
s AS (
    SELECT upper(substr(nutsCode, 1, 2)) AS country, CAST(month(date) AS INTEGER) AS monthNum, quantity,
           productCode IN (SELECT id FROM selected) AS is_brand
    FROM sales_ok
    WHERE date <= DATE '2017-06-30' AND length(nutsCode) >= 2 AND productCode IN (SELECT id FROM products)
)
SELECT country, monthNum, CAST(coalesce(sum(quantity) FILTER (WHERE is_brand), 0) AS BIGINT) AS brandUnits,
       CAST(sum(quantity) AS BIGINT) AS allUnits,
       CASE WHEN sum(quantity) <> 0 THEN coalesce(sum(quantity) FILTER (WHERE is_brand), 0) / sum(quantity) END AS share
FROM s GROUP BY 1, 2
