-- Classes by units sold before a product: below 80% A, below 95% B, else C.
selected AS (
    SELECT id, name FROM catalogue
    WHERE id IN (SELECT productCode FROM homologations_ok WHERE lower(vehicle.brand) = lower('Velora'))
),
sold AS (
    SELECT productCode, sum(quantity) AS units FROM sales_ok
    WHERE starts_with(lower(nutsCode), lower('it')) AND date <= DATE '2017-06-30' GROUP BY 1
),
ranked AS (
    SELECT id, name, CAST(coalesce(units, 0) AS BIGINT) AS netUnits, greatest(coalesce(units, 0), 0) AS pos,
           row_number() OVER (ORDER BY coalesce(units, 0) DESC, id) AS rank
    FROM selected LEFT JOIN sold ON productCode = id
),
summed AS (
    SELECT *, sum(pos) OVER () AS total, sum(pos) OVER (ORDER BY rank) - pos AS before FROM ranked
)
SELECT id, name, netUnits, CAST(rank AS INTEGER) AS rank,
       CASE WHEN netUnits > 0 THEN CAST(before + pos AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulativeShare,
       CASE WHEN netUnits > 0 AND before * 100 < total * 80 THEN 'A'
            WHEN netUnits > 0 AND before * 100 < total * 95 THEN 'B' ELSE 'C' END AS abcClass
FROM summed
