-- Data problems per raw table; every issue is listed, zero counts included.
prod_ids AS (SELECT id, count(*) AS n FROM products GROUP BY id),
known AS (SELECT DISTINCT id FROM products),
h AS (
    SELECT l.*, k.id IS NOT NULL AS is_known FROM homologations_loaded l LEFT JOIN known k ON k.id = l.productCode
),
s AS (
    SELECT f.*, k.id IS NOT NULL AS is_known FROM sales_flagged f LEFT JOIN known k ON k.id = f.productCode
),
counts AS (
    SELECT 'products' AS tableName, 'rows' AS issue, (SELECT count(*) FROM products) AS rowCount
    UNION ALL SELECT 'products', 'null_name', (SELECT count(*) FROM products WHERE name IS NULL)
    UNION ALL SELECT 'products', 'id_with_several_rows', (SELECT coalesce(sum(n), 0) FROM prod_ids WHERE n > 1)
    UNION ALL SELECT 'homologations', 'rows', (SELECT count(*) FROM h)
    UNION ALL SELECT 'homologations', 'too_few_fields', (SELECT count(*) FROM h WHERE parseError AND raw_vehicle IS NOT NULL)
    UNION ALL SELECT 'homologations', 'missing_vehicle', (SELECT count(*) FROM h WHERE raw_vehicle IS NULL)
    UNION ALL SELECT 'homologations', 'null_product_code', (SELECT count(*) FROM h WHERE productCode IS NULL)
    UNION ALL SELECT 'homologations', 'unknown_product', (SELECT count(*) FROM h WHERE productCode IS NOT NULL AND NOT is_known)
    UNION ALL SELECT 'cross_sales', 'rows', (SELECT count(*) FROM s)
    UNION ALL SELECT 'cross_sales', 'bad_date', (SELECT count(*) FROM s WHERE reason = 'bad_date')
    UNION ALL SELECT 'cross_sales', 'bad_quantity', (SELECT count(*) FROM s WHERE reason = 'bad_quantity')
    UNION ALL SELECT 'cross_sales', 'bad_price', (SELECT count(*) FROM s WHERE reason = 'bad_price')
    UNION ALL SELECT 'cross_sales', 'missing_region', (SELECT count(*) FROM s WHERE reason = 'missing_region')
    UNION ALL SELECT 'cross_sales', 'clamped_date',
        (SELECT count(*) FROM s WHERE p_date IS NOT NULL AND day(p_date) <> try_cast(substr(raw_date, 7, 2) AS INTEGER))
    UNION ALL SELECT 'cross_sales', 'null_product_code', (SELECT count(*) FROM s WHERE productCode IS NULL)
    UNION ALL SELECT 'cross_sales', 'unknown_product', (SELECT count(*) FROM s WHERE productCode IS NOT NULL AND NOT is_known)
    UNION ALL SELECT 'cross_sales', 'null_seller', (SELECT count(*) FROM s WHERE sellerID IS NULL)
    UNION ALL SELECT 'cross_sales', 'repeated_row',
        (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cross_sales)) FROM cross_sales)
)
SELECT tableName, issue, CAST(rowCount AS BIGINT) AS rowCount FROM counts
