per_product AS (
    SELECT CAST(month(date) AS INTEGER) AS monthNum, productCode, CAST(sum(quantity) AS BIGINT) AS netUnits
    FROM sales_ok
    WHERE starts_with(lower(nutsCode), lower('it')) AND date <= DATE '2017-06-30'
      AND productCode IN (SELECT id FROM products)
    GROUP BY ALL
)
SELECT r.monthNum, r.rank, r.productCode, c.name, r.netUnits FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY monthNum ORDER BY netUnits DESC, productCode) AS INTEGER) AS rank
    FROM per_product
) r JOIN catalogue c ON c.id = r.productCode
WHERE r.rank <= 5
