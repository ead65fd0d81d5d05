SELECT productCode, monthNum, max(quantity) AS maxSale FROM facts GROUP BY productCode, monthNum
