SELECT * FROM sales_ok WHERE starts_with(lower(nutsCode), lower('it'))
