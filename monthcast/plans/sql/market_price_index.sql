-- Month-to-month price index of a market; each product is compared with itself.
monthly AS (
    SELECT productCode, year(date) * 12 + month(date) - 1 AS m, sum(quantity) AS q, sum(quantity * pricePerUnit) / sum(quantity) AS p
    FROM sales_ok
    WHERE lower(nutsCode) LIKE 'it%' AND date <= DATE '2017-06-30' AND quantity > 0 AND pricePerUnit > 0
      AND isfinite(pricePerUnit) AND productCode IS NOT NULL
    GROUP BY ALL
),
months AS (SELECT m, lag(m) OVER (ORDER BY m) AS before FROM (SELECT DISTINCT m FROM monthly)),
links AS (
    SELECT months.m, count(*) AS n,
           sqrt(sum(b.p * a.q) / sum(a.p * a.q) * (sum(b.p * b.q) / sum(a.p * b.q))) AS link
    FROM months JOIN monthly b ON b.m = months.m JOIN monthly a ON a.m = months.before AND a.productCode = b.productCode
    GROUP BY months.m
)
SELECT CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS monthNum, coalesce(n, 0) AS matchedProducts,
       100 * product(coalesce(link, 1)) OVER (ORDER BY m) AS priceIndex
FROM months LEFT JOIN links USING (m)
