SELECT productCode, monthNum, CAST(coalesce(min(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS minSale
FROM facts GROUP BY productCode, monthNum
