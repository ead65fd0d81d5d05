-- Brand Velora, market it, top 3 sellers: run date 2016-12-31 against 2017-06-30.
selected AS (
    SELECT id, name FROM catalogue
    WHERE id IN (SELECT productCode FROM homologations_ok WHERE lower(vehicle.brand) = lower('Velora'))
),
scoped_a AS (
    SELECT * FROM facts
    WHERE starts_with(lower(nutsCode), lower('it')) AND date <= DATE '2016-12-31'
      AND productCode IN (SELECT id FROM selected)
),
seller_ranks_a AS (
    SELECT productCode, monthNum, sellerID,
           row_number() OVER (PARTITION BY productCode, monthNum ORDER BY sum(quantity) DESC, sellerID ASC NULLS LAST) AS rk
    FROM scoped_a GROUP BY productCode, monthNum, sellerID
),
tops_a AS (
    SELECT productCode, monthNum, coalesce(list(sellerID ORDER BY rk) FILTER (WHERE rk <= 3), []) AS topSellers
    FROM seller_ranks_a GROUP BY productCode, monthNum
),
stats_a AS (
    SELECT productCode, monthNum,
           CAST(sum(quantity) AS BIGINT) AS totalSales,
           CAST(count(*) AS BIGINT) AS transactionsCount,
           CAST(sum(quantity) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS averageSales,
           CASE WHEN count(*) > 1 THEN sqrt(
               CAST(CAST(count(*) AS HUGEINT) * sum(CAST(quantity AS HUGEINT) * quantity)
                    - CAST(sum(quantity) AS HUGEINT) * sum(quantity) AS DOUBLE)
               / CAST(count(*) * (count(*) - 1) AS DOUBLE)) ELSE 0.0 END AS std,
           CAST(coalesce(min(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS minSale,
           max(quantity) AS maxSale
    FROM scoped_a GROUP BY productCode, monthNum
),
series_a AS (
    SELECT c.id, n.monthNum, coalesce(s.transactionsCount, 0) AS cnt, coalesce(s.totalSales, 0) AS total,
           coalesce(s.minSale, 0) AS mn, coalesce(s.maxSale, 0) AS mx, coalesce(t.topSellers, []) AS tops
    FROM selected c CROSS JOIN month_names n
    LEFT JOIN stats_a s ON s.productCode = c.id AND s.monthNum = n.monthNum
    LEFT JOIN tops_a t ON t.productCode = c.id AND t.monthNum = n.monthNum
),
scoped_b AS (
    SELECT * FROM facts
    WHERE starts_with(lower(nutsCode), lower('it')) AND date <= DATE '2017-06-30'
      AND productCode IN (SELECT id FROM selected)
),
seller_ranks_b AS (
    SELECT productCode, monthNum, sellerID,
           row_number() OVER (PARTITION BY productCode, monthNum ORDER BY sum(quantity) DESC, sellerID ASC NULLS LAST) AS rk
    FROM scoped_b GROUP BY productCode, monthNum, sellerID
),
tops_b AS (
    SELECT productCode, monthNum, coalesce(list(sellerID ORDER BY rk) FILTER (WHERE rk <= 3), []) AS topSellers
    FROM seller_ranks_b GROUP BY productCode, monthNum
),
stats_b AS (
    SELECT productCode, monthNum,
           CAST(sum(quantity) AS BIGINT) AS totalSales,
           CAST(count(*) AS BIGINT) AS transactionsCount,
           CAST(sum(quantity) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS averageSales,
           CASE WHEN count(*) > 1 THEN sqrt(
               CAST(CAST(count(*) AS HUGEINT) * sum(CAST(quantity AS HUGEINT) * quantity)
                    - CAST(sum(quantity) AS HUGEINT) * sum(quantity) AS DOUBLE)
               / CAST(count(*) * (count(*) - 1) AS DOUBLE)) ELSE 0.0 END AS std,
           CAST(coalesce(min(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS minSale,
           max(quantity) AS maxSale
    FROM scoped_b GROUP BY productCode, monthNum
),
series_b AS (
    SELECT c.id, n.monthNum, coalesce(s.transactionsCount, 0) AS cnt, coalesce(s.totalSales, 0) AS total,
           coalesce(s.minSale, 0) AS mn, coalesce(s.maxSale, 0) AS mx, coalesce(t.topSellers, []) AS tops
    FROM selected c CROSS JOIN month_names n
    LEFT JOIN stats_b s ON s.productCode = c.id AND s.monthNum = n.monthNum
    LEFT JOIN tops_b t ON t.productCode = c.id AND t.monthNum = n.monthNum
)
SELECT a.id, a.monthNum, a.cnt AS countBefore, b.cnt AS countAfter, a.total AS totalBefore, b.total AS totalAfter,
       a.tops IS DISTINCT FROM b.tops AS sellersChanged
FROM series_a a JOIN series_b b USING (id, monthNum)
WHERE a.cnt <> b.cnt OR a.total <> b.total OR a.mn <> b.mn OR a.mx <> b.mx OR a.tops IS DISTINCT FROM b.tops
