SELECT id, count(*) AS rowCount, count(DISTINCT name) AS nameCount, bool_or(name IS NULL) AS hasNullName
FROM products GROUP BY id HAVING count(*) > 1
