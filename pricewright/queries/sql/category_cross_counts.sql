SELECT shop, segment, count(*) AS n_rows
FROM offers
WHERE shop IS NOT NULL AND segment IS NOT NULL
GROUP BY ALL
