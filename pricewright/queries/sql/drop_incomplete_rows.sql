SELECT * FROM laptops WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(inches) AND NOT isnan(price)
