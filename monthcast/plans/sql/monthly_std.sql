-- Sample standard deviation from exact integer moments; 0.0 for one row.
SELECT productCode, monthNum,
       CASE WHEN count(*) > 1 THEN sqrt(
           CAST(CAST(count(*) AS HUGEINT) * sum(CAST(quantity AS HUGEINT) * quantity)
                - CAST(sum(quantity) AS HUGEINT) * sum(quantity) AS DOUBLE)
           / CAST(count(*) * (count(*) - 1) AS DOUBLE)) ELSE 0.0 END AS std
FROM facts GROUP BY productCode, monthNum
