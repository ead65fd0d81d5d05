-- Twelve origins up to May 2017; each fits a line to the zero-filled months up to it.
selected AS (
    SELECT id, name FROM catalogue
    WHERE id IN (SELECT productCode FROM homologations_ok WHERE lower(vehicle.brand) = lower('Velora'))
),
hist AS (
    SELECT productCode AS id, year(date) * 12 + month(date) - 1 AS m, sum(quantity) AS y FROM sales_ok
    WHERE starts_with(lower(nutsCode), lower('it')) AND date <= DATE '2017-06-30'
      AND productCode IN (SELECT id FROM selected)
    GROUP BY ALL
),
firsts AS (SELECT id, min(m) AS first FROM hist GROUP BY id),
origins AS (SELECT 2017 * 12 + 4 - k AS origin FROM range(0, 12) t(k)),
dense AS (
    SELECT f.id, o.origin, k.m, CAST(coalesce(h.y, 0) AS DOUBLE) AS y
    FROM firsts f JOIN origins o ON o.origin >= f.first, range(2000 * 12, 2017 * 12 + 6) k(m)
    LEFT JOIN hist h ON h.id = f.id AND h.m = k.m
    WHERE k.m BETWEEN f.first AND o.origin + 1
),
fit AS (
    SELECT id, origin,
           CASE WHEN count(*) FILTER (WHERE m <= origin) > 1 THEN regr_slope(y, m) FILTER (WHERE m <= origin) ELSE 0.0 END AS slope,
           avg(y) FILTER (WHERE m <= origin) AS ybar, avg(m) FILTER (WHERE m <= origin) AS mbar,
           max(y) FILTER (WHERE m = origin + 1) AS actual, max(y) FILTER (WHERE m = origin) AS latest
    FROM dense GROUP BY id, origin
)
SELECT id, count(*) AS origins, avg(abs(ybar + slope * (origin + 1 - mbar) - actual)) AS meanAbsoluteError,
       avg(ybar + slope * (origin + 1 - mbar) - actual) AS bias, avg(abs(latest - actual)) AS naiveError
FROM fit GROUP BY id
