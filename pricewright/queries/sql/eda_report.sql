WITH finite AS (
    SELECT offer_id, column_name, value::DOUBLE AS value
    FROM offers UNPIVOT (value FOR column_name IN (ram_gb, storage_gb, cpu_speed, screen, weight_kg, final_price))
    WHERE isfinite(value)
), fenced AS (
    SELECT *, value < q1 - 1.5 * (q3 - q1) - 1e-9 OR value > q3 + 1.5 * (q3 - q1) + 1e-9 AS is_outlier
    FROM finite
    JOIN (
        SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
        FROM finite GROUP BY ALL
    ) USING (column_name)
), centred AS (
    SELECT *, value - avg(value) OVER (PARTITION BY column_name) AS d FROM fenced
), shapes AS (
    SELECT column_name, count(value) AS n, avg(value) AS mean, median(value) AS median,
        stddev_samp(value) AS std, min(value) AS min, max(value) AS max,
        IF(min(value) < max(value), avg(d ** 3) / avg(d ** 2) ** 1.5, NULL) AS skewness,
        IF(min(value) < max(value), avg(d ** 4) / avg(d ** 2) ** 2 - 3, NULL) AS kurtosis,
        count(*) FILTER (is_outlier) AS iqr_outliers
    FROM (SELECT unnest(['ram_gb', 'storage_gb', 'cpu_speed', 'screen', 'weight_kg', 'final_price']) AS column_name)
    LEFT JOIN centred USING (column_name)
    GROUP BY column_name
), links AS (
    SELECT column_name, IF(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS price_corr
    FROM (SELECT column_name, value AS x, final_price AS y FROM finite JOIN offers USING (offer_id))
    WHERE isfinite(y)
    GROUP BY column_name
)
SELECT column_name, n AS n_values, mean, median, std, min, max, skewness, kurtosis,
    IF(n > 2, skewness * sqrt(n * (n - 1)) / (n - 2), NULL) AS skewness_corrected,
    abs(skewness_corrected) > 1 AS is_skewed,
    price_corr,
    IF(column_name = 'final_price', NULL, row_number() OVER (
        PARTITION BY column_name = 'final_price' ORDER BY abs(price_corr) DESC NULLS LAST, column_name
    ))::INT AS corr_rank,
    iqr_outliers
FROM shapes LEFT JOIN links USING (column_name)
