-- Survival of each brand's products in market it at run date 2017-06-30; ended after 6 silent months.
brand_products AS (
    SELECT DISTINCT lower(h.vehicle.brand) AS brand, c.id FROM homologations_ok h JOIN catalogue c ON c.id = h.productCode
),
lives AS (
    SELECT productCode AS id, min(year(date) * 12 + month(date) - 1) AS a, max(year(date) * 12 + month(date) - 1) AS b
    FROM sales_ok WHERE starts_with(lower(nutsCode), 'it') AND date <= DATE '2017-06-30' AND quantity > 0 GROUP BY productCode
),
counts AS (
    SELECT brand, b - a + 1 AS months, count(*) AS products, count(*) FILTER (WHERE 2017 * 12 + 5 - b > 6) AS ended
    FROM lives JOIN brand_products USING (id) GROUP BY ALL
),
risks AS (SELECT *, sum(products) OVER (PARTITION BY brand ORDER BY months DESC) AS atRisk FROM counts)
SELECT brand, months, CAST(atRisk AS BIGINT) AS atRisk, ended,
       product(1 - ended / atRisk) OVER (PARTITION BY brand ORDER BY months) AS survival
FROM risks
