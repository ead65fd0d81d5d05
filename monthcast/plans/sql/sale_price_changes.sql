-- Every sale beside the last price that the same seller asked for the product on an earlier day.
priced AS (
    SELECT productCode, sellerID, date, pricePerUnit, loadedAt FROM sales_ok
    WHERE quantity > 0 AND isfinite(pricePerUnit) AND productCode IS NOT NULL AND sellerID IS NOT NULL
),
days AS (
    SELECT productCode, sellerID, date, min(pricePerUnit) AS price
    FROM (SELECT *, rank() OVER (PARTITION BY productCode, sellerID, date ORDER BY loadedAt DESC) AS place FROM priced)
    WHERE place = 1 GROUP BY ALL
),
steps AS (
    SELECT productCode, sellerID, date,
           lag(date) OVER w AS previousDate, lag(price) OVER w AS previousPrice
    FROM days WINDOW w AS (PARTITION BY productCode, sellerID ORDER BY date)
)
SELECT productCode, sellerID, date, pricePerUnit, previousDate, previousPrice,
       (pricePerUnit - previousPrice) / nullif(previousPrice, 0) AS change
FROM priced JOIN steps USING (productCode, sellerID, date)
