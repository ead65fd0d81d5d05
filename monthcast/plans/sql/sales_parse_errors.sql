SELECT raw_date AS date, productCode, sellerName, sellerTown, sellerID, country, nutsCode,
       raw_quantity AS quantity, raw_price AS pricePerUnit, loadedAt, reason
FROM sales_flagged WHERE reason IS NOT NULL
