SELECT lower(vehicle.brand) AS brand, vehicle.group AS "group", vehicle.model AS model, vehicle.modelCode AS modelCode,
       count(*) AS approvals,
       count(DISTINCT CASE WHEN productCode IN (SELECT id FROM products) THEN productCode END) AS products,
       count(DISTINCT CASE WHEN productCode NOT IN (SELECT id FROM products) THEN productCode END) AS unknownCodes
FROM homologations_ok
GROUP BY 1, 2, 3, 4
