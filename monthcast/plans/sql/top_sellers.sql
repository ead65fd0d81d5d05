SELECT productCode, monthNum, coalesce(list(sellerID ORDER BY rk) FILTER (WHERE rk <= 3), []) AS topSellers
FROM (
    SELECT productCode, monthNum, sellerID,
           row_number() OVER (PARTITION BY productCode, monthNum ORDER BY sum(quantity) DESC, sellerID ASC NULLS LAST) AS rk
    FROM facts GROUP BY productCode, monthNum, sellerID
) GROUP BY productCode, monthNum
