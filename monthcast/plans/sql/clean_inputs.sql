-- The parse rules again, over trimmed texts.
trimmed AS (
    SELECT * REPLACE (
        regexp_replace(date, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS date,
        regexp_replace(productCode, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS productCode,
        regexp_replace(sellerName, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sellerName,
        regexp_replace(sellerTown, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sellerTown,
        regexp_replace(sellerID, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sellerID,
        regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country,
        regexp_replace(nutsCode, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS nutsCode,
        regexp_replace(quantity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS quantity,
        regexp_replace(pricePerUnit, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pricePerUnit)
    FROM cross_sales
)
SELECT date, productCode, sellerName, sellerTown, sellerID, country, nutsCode, quantity, pricePerUnit, loadedAt FROM trimmed
WHERE regexp_full_match(date, '[0-9]{8}') AND substr(date, 1, 4) <> '0000'
  AND substr(date, 5, 2) BETWEEN '01' AND '12' AND substr(date, 7, 2) BETWEEN '01' AND '31'
  AND regexp_full_match(quantity, '[+-]?[0-9]+') AND try_cast(quantity AS BIGINT) IS NOT NULL
  AND regexp_full_match(pricePerUnit, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)')
  AND nutsCode IS NOT NULL
