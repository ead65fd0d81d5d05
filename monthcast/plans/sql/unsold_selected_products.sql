selected AS (
    SELECT id, name FROM catalogue
    WHERE id IN (SELECT productCode FROM homologations_ok WHERE lower(vehicle.brand) = lower('Velora'))
)
SELECT id, name FROM selected
WHERE id NOT IN (
    SELECT productCode FROM sales_ok
    WHERE starts_with(lower(nutsCode), lower('it')) AND date <= DATE '2017-06-30' AND productCode IS NOT NULL)
