WITH quotes AS (
    SELECT *, actual_price - quoted_price AS e
    FROM valuations
    WHERE model_name IS NOT NULL AND split IS NOT NULL AND isfinite(actual_price) AND isfinite(quoted_price)
)
SELECT model_name, last_day(valued_at) AS month_end, count(*) AS n_rows, round(avg(e), 9) AS mean_residual,
    sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, max(abs(e)) AS max_error,
    IF(min(actual_price) < max(actual_price), 1 - avg(e * e) / var_pop(actual_price), NULL) AS r2
FROM quotes
WHERE split = 'test' AND valued_at IS NOT NULL
GROUP BY ALL
