-- Units of each sale month delivered before March 2017, and what they will grow to.
arrived AS (
    SELECT year(date) * 12 + month(date) - 1 AS m, 2017 * 12 + 1 - m AS oldest, quantity,
           greatest(0, year(loadedAt AT TIME ZONE 'UTC') * 12 + month(loadedAt AT TIME ZONE 'UTC') - 1 - m) AS age
    FROM sales_ok
    WHERE lower(nutsCode) LIKE 'it%' AND date < DATE '2017-03-01' AND loadedAt < TIMESTAMPTZ '2017-03-01 00:00:00+00'
),
ages AS (SELECT unnest(range(0, (SELECT max(oldest) FROM arrived))) AS a),
growth AS (
    SELECT a, sum(quantity) FILTER (age <= a + 1) AS later, sum(quantity) FILTER (age <= a) AS total
    FROM ages JOIN arrived ON oldest > a GROUP BY a
),
delivered AS (SELECT m, oldest, CAST(sum(quantity) AS BIGINT) AS units FROM arrived GROUP BY ALL)
SELECT CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS monthNum, units AS deliveredUnits,
       units * coalesce((SELECT product(CASE WHEN later > 0 AND total > 0 THEN later / total ELSE 1 END) FROM growth WHERE a >= oldest), 1) AS expectedUnits
FROM delivered
