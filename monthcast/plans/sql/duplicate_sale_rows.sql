SELECT date, productCode, sellerName, sellerTown, sellerID, country, nutsCode, quantity, pricePerUnit,
       count(*) AS copies, count(DISTINCT loadedAt) AS deliveries,
       min(loadedAt) AS firstLoadedAt, max(loadedAt) AS lastLoadedAt
FROM cross_sales
GROUP BY date, productCode, sellerName, sellerTown, sellerID, country, nutsCode, quantity, pricePerUnit
HAVING count(*) > 1
