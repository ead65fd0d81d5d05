f AS (SELECT * FROM sales_ok WHERE productCode IS NOT NULL),
med AS (SELECT productCode, median(quantity::DOUBLE) AS median FROM f GROUP BY productCode),
mad AS (SELECT f.productCode, median(abs(f.quantity - m.median)) AS mad FROM f JOIN med m USING (productCode) GROUP BY 1)
SELECT f.productCode, f.date, f.sellerID, f.nutsCode, f.quantity, m.median, a.mad
FROM f JOIN med m USING (productCode) JOIN mad a USING (productCode)
WHERE (a.mad > 0 AND abs(f.quantity - m.median) > 10 * a.mad) OR (a.mad = 0 AND abs(f.quantity - m.median) > 50)
