SELECT id, name FROM catalogue
WHERE id IN (SELECT productCode FROM homologations_ok WHERE lower(vehicle.brand) = lower('Velora'))
