SELECT ram_gb, status, count(*) AS n_values, avg(final_price) AS mean_price,
    avg(final_price) - 1.959964 * stddev_samp(final_price) / sqrt(count(*)) AS ci_low,
    avg(final_price) + 1.959964 * stddev_samp(final_price) / sqrt(count(*)) AS ci_high
FROM offers
WHERE ram_gb IS NOT NULL AND status IS NOT NULL AND isfinite(final_price)
GROUP BY ram_gb, status
