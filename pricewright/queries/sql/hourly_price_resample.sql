WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(listed_at)), max(listed_at), INTERVAL 1 HOUR)) AS period_start
    FROM offers
), prices AS (
    SELECT date_trunc('hour', listed_at) AS period_start, final_price FROM offers WHERE isfinite(final_price)
)
SELECT period_start, count(final_price) AS n_values, avg(final_price) AS mean_price
FROM hours LEFT JOIN prices USING (period_start)
GROUP BY ALL
