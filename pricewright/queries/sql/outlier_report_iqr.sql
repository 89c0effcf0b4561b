WITH finite AS (
    SELECT column_name, value::DOUBLE AS value
    FROM offers UNPIVOT (value FOR column_name IN (ram_gb, storage_gb, cpu_speed, screen, weight_kg, final_price))
    WHERE isfinite(value)
), fenced AS (
    SELECT *, value < q1 - 1.5 * (q3 - q1) - 1e-9 OR value > q3 + 1.5 * (q3 - q1) + 1e-9 AS is_outlier
    FROM finite
    JOIN (
        SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
        FROM finite GROUP BY ALL
    ) USING (column_name)
)
SELECT column_name, q1, q3,
    round(q1 - 1.5 * (q3 - q1), 9) AS lower_bound,
    round(q3 + 1.5 * (q3 - q1), 9) AS upper_bound,
    count(*) FILTER (is_outlier) AS n_outliers,
    100 * count(*) FILTER (is_outlier) / (SELECT count(*) FROM offers) AS percent,
    min(value) AS min, max(value) AS max
FROM (SELECT unnest(['ram_gb', 'storage_gb', 'cpu_speed', 'screen', 'weight_kg', 'final_price']) AS column_name)
LEFT JOIN fenced USING (column_name)
GROUP BY column_name, q1, q3
