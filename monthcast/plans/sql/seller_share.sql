selected AS (
    SELECT id FROM catalogue
    WHERE id IN (SELECT productCode FROM homologations_ok WHERE lower(vehicle.brand) = lower('Velora'))
),
ps AS (
    SELECT productCode, CAST(month(date) AS INTEGER) AS monthNum, sellerID, CAST(sum(quantity) AS BIGINT) AS sellerTotal
    FROM sales_ok
    WHERE starts_with(lower(nutsCode), lower('it')) AND date <= DATE '2017-06-30'
      AND productCode IN (SELECT id FROM selected)
    GROUP BY ALL
)
SELECT productCode, monthNum, sellerID, sellerTotal,
       CAST(sum(sellerTotal) OVER (PARTITION BY productCode, monthNum) AS BIGINT) AS productTotal,
       CASE WHEN sum(sellerTotal) OVER (PARTITION BY productCode, monthNum) <> 0
            THEN sellerTotal / sum(sellerTotal) OVER (PARTITION BY productCode, monthNum) END AS share
FROM ps
