SELECT productCode, count(*) AS approvals,
       count(DISTINCT CASE WHEN NOT parseError THEN lower(vehicle.brand) END) AS brands
FROM homologations_loaded
WHERE productCode IS NOT NULL AND productCode NOT IN (SELECT id FROM products)
GROUP BY productCode
