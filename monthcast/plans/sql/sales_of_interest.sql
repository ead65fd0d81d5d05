SELECT * FROM sales_ok
WHERE starts_with(lower(nutsCode), lower('it')) AND date <= DATE '2017-06-30'
  AND productCode IN (
      SELECT id FROM catalogue
      WHERE id IN (SELECT productCode FROM homologations_ok WHERE lower(vehicle.brand) = lower('Velora')))
