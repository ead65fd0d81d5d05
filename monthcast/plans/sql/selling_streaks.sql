-- Unbroken runs of selling months per product, market it, run date 2017-06-30.
months AS (
    SELECT productCode, year(date) * 12 + month(date) - 1 AS m, sum(quantity) AS units
    FROM sales_ok
    WHERE starts_with(lower(nutsCode), 'it') AND date <= DATE '2017-06-30' AND productCode IS NOT NULL
    GROUP BY ALL HAVING max(quantity) > 0
),
numbered AS (SELECT *, m - row_number() OVER (PARTITION BY productCode ORDER BY m) AS run FROM months),
runs AS (SELECT productCode, min(m) AS a, max(m) AS b, sum(units) AS units FROM numbered GROUP BY productCode, run)
SELECT productCode, make_date(a // 12, a % 12 + 1, 1) AS firstMonth, make_date(b // 12, b % 12 + 1, 1) AS lastMonth,
       b - a + 1 AS months, CAST(units AS BIGINT) AS units, a - lag(b) OVER (PARTITION BY productCode ORDER BY a) - 1 AS gapBefore
FROM runs
