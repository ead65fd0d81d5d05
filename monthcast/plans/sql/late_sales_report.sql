d AS (SELECT *, date_diff('day', date, CAST(timezone('UTC', loadedAt) AS DATE)) AS delay FROM sales_ok)
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS monthNum, count(*) AS rowsTotal,
       count(*) FILTER (WHERE delay > 7) AS lateRows,
       CAST(coalesce(sum(quantity) FILTER (WHERE delay > 7), 0) AS BIGINT) AS lateUnits,
       CAST(max(delay) AS INTEGER) AS maxDelayDays,
       (count(*) FILTER (WHERE delay > 7)) / count(*) AS lateShare
FROM d GROUP BY 1, 2
