selected AS (
    SELECT id FROM catalogue
    WHERE id IN (SELECT productCode FROM homologations_ok WHERE lower(vehicle.brand) = lower('Velora'))
),
coded AS (
    SELECT productCode, CAST(month(date) AS INTEGER) AS monthNum, quantity,
           regexp_replace(upper(nutsCode), '[ \t\r\n\f\x0B]+$', '') AS code
    FROM sales_ok WHERE date <= DATE '2017-06-30' AND productCode IN (SELECT id FROM selected)
)
SELECT productCode AS id, monthNum, CAST(l AS INTEGER) AS level, substr(code, 1, l) AS regionPrefix,
       CAST(sum(quantity) AS BIGINT) AS totalSales, count(*) AS transactionsCount
FROM coded, range(2, 6) t(l)
WHERE length(code) >= l
GROUP BY 1, 2, 3, 4
