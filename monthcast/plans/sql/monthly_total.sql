SELECT productCode, monthNum, CAST(sum(quantity) AS BIGINT) AS totalSales FROM facts GROUP BY productCode, monthNum
