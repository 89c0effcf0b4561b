WITH finite AS (
    SELECT brand, status, final_price AS value FROM offers WHERE isfinite(final_price)
), fenced AS (
    SELECT *, value < q1 - 1.5 * (q3 - q1) - 1e-9 OR value > q3 + 1.5 * (q3 - q1) + 1e-9 AS is_outlier
    FROM finite
    JOIN (
        SELECT brand, status, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
        FROM finite GROUP BY ALL
    ) USING (brand, status)
)
SELECT brand, status, count(*) AS n_values, q1, median(value) AS median, q3,
    least(q1, min(value) FILTER (NOT is_outlier)) AS whisker_low,
    greatest(q3, max(value) FILTER (NOT is_outlier)) AS whisker_high,
    count(*) FILTER (is_outlier) AS n_outliers
FROM fenced
GROUP BY brand, status, q1, q3
