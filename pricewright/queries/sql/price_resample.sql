WITH days AS (
    SELECT unnest(generate_series(min(listed_at)::DATE, max(listed_at)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM offers
), periods AS (
    SELECT day, unnest(['day', 'month', 'quarter']) AS freq,
        unnest([day, last_day(day), last_day(date_trunc('quarter', day) + INTERVAL 2 MONTH)]) AS period_end
    FROM days
)
SELECT freq, period_end, count(price) AS n_values, avg(price) AS mean_price
FROM periods
LEFT JOIN (SELECT listed_at::DATE AS day, final_price AS price FROM offers WHERE isfinite(final_price)) USING (day)
GROUP BY ALL
