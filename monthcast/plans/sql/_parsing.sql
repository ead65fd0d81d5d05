-- Shared parse rules of the three raw inputs (every raw column is text).
sales_checked AS (
    SELECT *,
        regexp_replace(quantity, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS q_text,
        regexp_replace(pricePerUnit, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS p_text,
        try_cast(substr(date, 1, 4) AS INTEGER) AS y_num,
        try_cast(substr(date, 5, 2) AS INTEGER) AS m_num,
        try_cast(substr(date, 7, 2) AS INTEGER) AS d_num
    FROM cross_sales
),
sales_typed AS (
    SELECT
        date AS raw_date, productCode, sellerName, sellerTown, sellerID, country, nutsCode,
        quantity AS raw_quantity, pricePerUnit AS raw_price, loadedAt,
        CASE WHEN regexp_full_match(date, '[0-9]{8}') AND y_num >= 1
                  AND m_num BETWEEN 1 AND 12 AND d_num BETWEEN 1 AND 31
             THEN least(make_date(y_num, m_num, 1) + (d_num - 1), last_day(make_date(y_num, m_num, 1)))
        END AS p_date,
        CASE WHEN regexp_full_match(q_text, '[+-]?[0-9]+') THEN try_cast(q_text AS BIGINT) END AS p_quantity,
        CASE WHEN regexp_full_match(p_text, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)')
             THEN try_cast(p_text AS DOUBLE) END AS p_price
    FROM sales_checked
),
sales_flagged AS (
    SELECT *,
        CASE WHEN p_date IS NULL THEN 'bad_date'
             WHEN p_quantity IS NULL THEN 'bad_quantity'
             WHEN p_price IS NULL THEN 'bad_price'
             WHEN nutsCode IS NULL THEN 'missing_region' END AS reason
    FROM sales_typed
),
sales_ok AS (
    SELECT CAST(p_date AS DATE) AS date, productCode, sellerName, sellerTown, sellerID, country, nutsCode,
           p_quantity AS quantity, p_price AS pricePerUnit, loadedAt
    FROM sales_flagged WHERE reason IS NULL
),
homologations_split AS (
    SELECT productCode, vehicle AS raw_vehicle,
           string_split(regexp_replace(regexp_replace(vehicle, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ':+$', ''), ':') AS parts
    FROM homologations
),
homologations_loaded AS (
    SELECT productCode, raw_vehicle,
           CASE WHEN len(parts) >= 3 THEN
               {'group': parts[1], 'brand': parts[2], 'model': parts[3], 'modelCode': parts[-1]} END AS vehicle,
           coalesce(len(parts) < 3, true) AS parseError
    FROM homologations_split
),
homologations_ok AS (
    SELECT productCode, vehicle FROM homologations_loaded WHERE NOT parseError
),
catalogue AS (
    SELECT id, CASE WHEN count(*) > count(name) THEN NULL ELSE min(name) END AS name
    FROM products GROUP BY id
),
facts AS (
    SELECT productCode, CAST(month(date) AS INTEGER) AS monthNum, sellerID, quantity, date, nutsCode
    FROM sales_ok WHERE productCode IS NOT NULL
),
month_names AS (
    SELECT CAST(m AS INTEGER) AS monthNum,
           ['JANUARY', 'FEBRUARY', 'MARCH', 'APRIL', 'MAY', 'JUNE', 'JULY', 'AUGUST',
            'SEPTEMBER', 'OCTOBER', 'NOVEMBER', 'DECEMBER'][m] AS month
    FROM range(1, 13) t(m)
),
