SELECT listed_at::DATE AS day, status, count(*) AS n_values,
    avg(final_price) AS mean_price, min(final_price) AS min_price, max(final_price) AS max_price
FROM offers
WHERE listed_at IS NOT NULL AND status IS NOT NULL AND isfinite(final_price)
GROUP BY ALL
