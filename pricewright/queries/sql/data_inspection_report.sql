WITH content AS (
    SELECT * EXCLUDE (offer_id) REPLACE (
        IF(isnan(cpu_speed), NULL, IF(cpu_speed = 0, 0, cpu_speed)) AS cpu_speed,
        IF(isnan(screen), NULL, IF(screen = 0, 0, screen)) AS screen,
        IF(isnan(weight_kg), NULL, IF(weight_kg = 0, 0, weight_kg)) AS weight_kg,
        IF(isnan(final_price), NULL, IF(final_price = 0, 0, final_price)) AS final_price
    )
    FROM offers
), present AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM content) ON COLUMNS(*) INTO NAME column_name VALUE n_present
), finite AS (
    SELECT column_name, value::DOUBLE AS value
    FROM offers
    UNPIVOT (value FOR column_name IN (in_stock, ram_gb, storage_gb, cpu_speed, screen, weight_kg, final_price))
    WHERE isfinite(value)
), fenced AS (
    SELECT *, value < q1 - 1.5 * (q3 - q1) - 1e-9 OR value > q3 + 1.5 * (q3 - q1) + 1e-9 AS is_outlier
    FROM finite
    JOIN (
        SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
        FROM finite GROUP BY ALL
    ) USING (column_name)
), described AS (
    SELECT column_name, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, min(q1) AS q25,
        median(value) AS median, min(q3) AS q75, max(value) AS max, count(*) FILTER (is_outlier) AS iqr_outliers
    FROM (SELECT unnest(['in_stock', 'ram_gb', 'storage_gb', 'cpu_speed', 'screen', 'weight_kg', 'final_price'])
        AS column_name)
    LEFT JOIN fenced USING (column_name)
    GROUP BY column_name
), sized AS (
    SELECT *, (SELECT count(*) FROM content) AS n_rows FROM present
)
SELECT column_name, n_rows, n_rows - n_present AS n_missing,
    n_rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM content)) AS duplicate_rows,
    bool_and(n_present = n_rows) OVER () AS rows_complete,
    mean, std, min, q25, median, q75, max, iqr_outliers
FROM sized LEFT JOIN described USING (column_name)
