SELECT CAST(p_date AS DATE) AS date, productCode, sellerName, sellerTown, sellerID, country, nutsCode,
       p_quantity AS quantity, p_price AS pricePerUnit, loadedAt, reason IS NOT NULL AS parseError
FROM sales_flagged
