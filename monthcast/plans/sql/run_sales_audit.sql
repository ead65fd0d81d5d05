-- Every sale row's outcome in a run for brand Velora, market it, run date 2017-06-30.
outcomes AS (
    SELECT CASE WHEN reason IS NOT NULL THEN 'parse_error'
                WHEN NOT starts_with(lower(nutsCode), lower('it')) THEN 'other_market'
                WHEN p_date > DATE '2017-06-30' THEN 'after_run_date'
                WHEN productCode IS NULL OR productCode NOT IN (SELECT id FROM products) THEN 'unknown_product'
                WHEN productCode NOT IN (SELECT productCode FROM homologations_ok
                                         WHERE lower(vehicle.brand) = lower('Velora') AND productCode IS NOT NULL) THEN 'not_approved'
                ELSE 'counted' END AS outcome, p_quantity
    FROM sales_flagged
)
SELECT o AS outcome, count(outcome) AS rowCount,
       CASE WHEN o <> 'parse_error' THEN CAST(coalesce(sum(p_quantity), 0) AS BIGINT) END AS units
FROM (SELECT unnest(['parse_error', 'other_market', 'after_run_date', 'unknown_product', 'not_approved', 'counted']) AS o)
LEFT JOIN outcomes ON outcome = o
GROUP BY o
