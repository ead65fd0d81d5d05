SELECT productCode, monthNum, CAST(count(*) AS BIGINT) AS transactionsCount FROM facts GROUP BY productCode, monthNum
