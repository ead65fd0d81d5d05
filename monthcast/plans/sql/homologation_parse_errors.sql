SELECT productCode, raw_vehicle AS vehicle,
       CASE WHEN raw_vehicle IS NULL THEN 'missing_vehicle' ELSE 'too_few_fields' END AS reason
FROM homologations_loaded WHERE parseError
