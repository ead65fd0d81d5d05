selected AS (
    SELECT id FROM catalogue
    WHERE id IN (SELECT productCode FROM homologations_ok WHERE lower(vehicle.brand) = lower('Velora'))
),
per_seller AS (
    SELECT sellerID, CAST(sum(quantity) AS BIGINT) AS netUnits, count(*) AS transactionsCount,
           count(DISTINCT productCode) AS productsSold
    FROM sales_ok
    WHERE starts_with(lower(nutsCode), lower('it')) AND date <= DATE '2017-06-30'
      AND productCode IN (SELECT id FROM selected)
    GROUP BY sellerID
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY netUnits DESC, sellerID ASC NULLS LAST) AS INTEGER) AS rank,
           sellerID, netUnits, transactionsCount, productsSold
    FROM per_seller
) WHERE rank <= 10
