SELECT productCode, CAST(month(date) AS INTEGER) AS monthNum, count(*) AS transactionsCount,
       count(*) FILTER (WHERE quantity < 0) AS returnCount,
       CAST(coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returnedUnits,
       count(*) FILTER (WHERE quantity = 0) AS zeroCount,
       (count(*) FILTER (WHERE quantity < 0)) / count(*) AS returnShare
FROM sales_ok
WHERE starts_with(lower(nutsCode), lower('it')) AND date <= DATE '2017-06-30' AND productCode IS NOT NULL
GROUP BY ALL
