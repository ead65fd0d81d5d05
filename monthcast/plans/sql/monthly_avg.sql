SELECT productCode, monthNum, CAST(sum(quantity) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS averageSales
FROM facts GROUP BY productCode, monthNum
