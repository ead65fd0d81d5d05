-- Brand Velora, market it, run date 2017-06-30.
selected AS (
    SELECT id, name FROM catalogue
    WHERE id IN (SELECT productCode FROM homologations_ok WHERE lower(vehicle.brand) = lower('Velora'))
),
m AS (
    SELECT productCode, monthNum, sum(quantity) AS total FROM facts
    WHERE starts_with(lower(nutsCode), lower('it')) AND date <= DATE '2017-06-30'
      AND productCode IN (SELECT id FROM selected)
    GROUP BY ALL
),
dense AS (
    SELECT c.id, n.monthNum, CAST(coalesce(m.total, 0) AS BIGINT) AS totalSales
    FROM selected c CROSS JOIN month_names n LEFT JOIN m ON m.productCode = c.id AND m.monthNum = n.monthNum
)
SELECT id, monthNum, totalSales, CAST(sum(totalSales) OVER (PARTITION BY id) AS BIGINT) AS yearTotal,
       CASE WHEN sum(totalSales) OVER (PARTITION BY id) <> 0 THEN totalSales / sum(totalSales) OVER (PARTITION BY id) END AS share
FROM dense
