WITH quotes AS (
    SELECT *, actual_price - quoted_price AS e
    FROM valuations
    WHERE model_name IS NOT NULL AND split IS NOT NULL AND isfinite(actual_price) AND isfinite(quoted_price)
), metrics AS (
    SELECT model_name, split, count(*) AS n, avg(e * e) AS mse, avg(abs(e)) AS mae, max(abs(e)) AS max_error,
        IF(min(actual_price) < max(actual_price), 1 - avg(e * e) / var_pop(actual_price), NULL) AS fit,
        IF(min(actual_price) < max(actual_price), 1 - var_pop(e) / var_pop(actual_price), NULL) AS explained,
        100 * avg(abs(e / nullif(actual_price, 0))) AS mape, bool_or(actual_price = 0) AS has_zero_actual
    FROM quotes GROUP BY ALL
)
SELECT model_name, split, n AS n_rows, mse, sqrt(mse) AS rmse, mae, max_error,
    round(fit, 9) AS r2, round(explained, 9) AS explained_variance,
    IF(n > 2, round(1 - (1 - fit) * (n - 1) / (n - 2), 9), NULL) AS adjusted_r2,
    mape, has_zero_actual,
    row_number() OVER (PARTITION BY split ORDER BY mse, model_name)::INT AS position
FROM metrics
