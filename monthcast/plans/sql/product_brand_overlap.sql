pairs AS (
    SELECT DISTINCT productCode, lower(vehicle.brand) AS brand FROM homologations_ok
    WHERE productCode IN (SELECT id FROM products)
)
SELECT a.brand AS brandA, b.brand AS brandB, count(DISTINCT a.productCode) AS sharedProducts
FROM pairs a JOIN pairs b ON a.productCode = b.productCode AND a.brand <= b.brand
GROUP BY 1, 2
