SELECT c.id, c.name,
       (SELECT count(*) FROM homologations_loaded h WHERE h.parseError AND h.productCode = c.id) AS brokenApprovals
FROM catalogue c
WHERE NOT EXISTS (SELECT 1 FROM homologations_ok h WHERE h.productCode = c.id)
