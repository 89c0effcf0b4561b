WITH quotes AS (
    SELECT *, actual_price - quoted_price AS e
    FROM valuations
    WHERE model_name IS NOT NULL AND split IS NOT NULL AND isfinite(actual_price) AND isfinite(quoted_price)
), bounded AS (
    SELECT *, quoted_price - margin AS lower, quoted_price + margin AS upper
    FROM (SELECT *, 1.959963984540054 * stddev_pop(e) OVER (PARTITION BY model_name, split) AS margin FROM quotes)
)
SELECT valuation_id, model_name, split, lower, upper, actual_price BETWEEN lower AND upper AS covered,
    avg((actual_price BETWEEN lower AND upper)::INT) OVER model AS coverage,
    avg(upper - lower) OVER model AS mean_width
FROM bounded
WINDOW model AS (PARTITION BY model_name, split)
