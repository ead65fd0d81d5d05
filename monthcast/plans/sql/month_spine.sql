SELECT c.id, c.name, n.monthNum, n.month
FROM catalogue c, month_names n
WHERE c.id IN (SELECT productCode FROM homologations_ok WHERE lower(vehicle.brand) = lower('Velora'))
