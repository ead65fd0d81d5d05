-- Market it, run date 2017-06-30: the latest year is July 2016 to June 2017.
active AS (
    SELECT sellerID, year(date) AS y, month(date) AS m, date > DATE '2016-06-30' AS latest, quantity FROM sales_ok
    WHERE starts_with(lower(nutsCode), lower('it')) AND date <= DATE '2017-06-30' AND sellerID IS NOT NULL
)
SELECT sellerID, CAST(m AS INTEGER) AS monthNum, count(DISTINCT y) AS activeYears, CAST(max(y) AS INTEGER) AS lastYear,
       CAST(sum(quantity) AS BIGINT) AS earlierUnits,
       sellerID NOT IN (SELECT sellerID FROM active WHERE latest) AS stoppedEntirely
FROM active GROUP BY sellerID, m HAVING NOT bool_or(latest)
