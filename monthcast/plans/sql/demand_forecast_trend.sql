-- Least-squares line over the zero-filled monthly history of each selected product
-- (brand Velora, market it, run date 2017-06-30), evaluated one month after the run date.
selected AS (
    SELECT id FROM catalogue
    WHERE id IN (SELECT productCode FROM homologations_ok WHERE lower(vehicle.brand) = lower('Velora'))
),
hist AS (
    SELECT productCode AS id, year(date) * 12 + month(date) - 1 AS m, sum(quantity) AS y
    FROM sales_ok
    WHERE starts_with(lower(nutsCode), lower('it')) AND date <= DATE '2017-06-30'
      AND productCode IN (SELECT id FROM selected)
    GROUP BY ALL
),
firsts AS (SELECT id, min(m) AS first FROM hist GROUP BY id),
dense AS (
    SELECT f.id, CAST(k.m - f.first AS DOUBLE) AS t, CAST(coalesce(h.y, 0) AS DOUBLE) AS y
    FROM firsts f, range(0, 2017 * 12 + 6) k(m)
    LEFT JOIN hist h ON h.id = f.id AND h.m = k.m
    WHERE k.m >= f.first
),
fit AS (
    SELECT id, count(*) AS n, max(t) AS T,
           CASE WHEN count(*) > 1 THEN regr_slope(y, t) ELSE 0.0 END AS slope, avg(y) AS ybar, avg(t) AS tbar
    FROM dense GROUP BY id
)
SELECT id, CAST(n AS INTEGER) AS monthsUsed, ybar - slope * tbar AS intercept, slope,
       ybar - slope * tbar + slope * (T + 1) AS forecast
FROM fit
