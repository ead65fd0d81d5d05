-- Full statistics record per product and month of the year over the whole feed, top 3 sellers.
seller_ranks AS (
    SELECT productCode, monthNum, sellerID,
           row_number() OVER (PARTITION BY productCode, monthNum ORDER BY sum(quantity) DESC, sellerID ASC NULLS LAST) AS rk
    FROM facts GROUP BY productCode, monthNum, sellerID
),
tops AS (
    SELECT productCode, monthNum, coalesce(list(sellerID ORDER BY rk) FILTER (WHERE rk <= 3), []) AS topSellers
    FROM seller_ranks GROUP BY productCode, monthNum
),
stats AS (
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
    FROM facts GROUP BY productCode, monthNum
)
SELECT s.productCode, s.monthNum, n.month, s.totalSales, s.transactionsCount, s.averageSales, s.std,
       s.minSale, s.maxSale, t.topSellers
FROM stats s JOIN tops t USING (productCode, monthNum) JOIN month_names n USING (monthNum)
