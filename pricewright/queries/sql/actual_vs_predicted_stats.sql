WITH quotes AS (
    SELECT *, actual_price - quoted_price AS e
    FROM valuations
    WHERE model_name IS NOT NULL AND split IS NOT NULL AND isfinite(actual_price) AND isfinite(quoted_price)
), both_series AS (
    SELECT *, unnest(['actual', 'predicted']) AS series, unnest([actual_price, quoted_price]) AS value FROM quotes
)
SELECT model_name, split, series, count(*) AS n_rows, avg(value) AS mean, median(value) AS median,
    stddev_pop(value) AS std, min(value) AS min, max(value) AS max,
    min(least(actual_price, quoted_price)) AS line_min, max(greatest(actual_price, quoted_price)) AS line_max
FROM both_series
GROUP BY ALL
