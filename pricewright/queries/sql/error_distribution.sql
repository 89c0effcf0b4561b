WITH quotes AS (
    SELECT *, actual_price - quoted_price AS e
    FROM valuations
    WHERE model_name IS NOT NULL AND split IS NOT NULL AND isfinite(actual_price) AND isfinite(quoted_price)
), errors AS (
    SELECT model_name, split, unnest(['absolute', 'squared', 'relative']) AS error_type,
        unnest([abs(e), e * e, 100 * abs(e / nullif(actual_price, 0))]) AS value
    FROM quotes
)
SELECT model_name, split, error_type, count(*) AS n_values, avg(value) AS mean, median(value) AS median,
    stddev_pop(value) AS std, min(value) AS min, max(value) AS max,
    quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.95) AS p95
FROM errors
WHERE value IS NOT NULL
GROUP BY ALL
