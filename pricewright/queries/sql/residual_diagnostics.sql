WITH quotes AS (
    SELECT *, actual_price - quoted_price AS e
    FROM valuations
    WHERE model_name IS NOT NULL AND split IS NOT NULL AND isfinite(actual_price) AND isfinite(quoted_price)
), shapes AS (
    SELECT model_name, split, count(*) AS n_rows, avg(e) AS mean, stddev_pop(e) AS std, min(e) AS min, max(e) AS max,
        IF(count(*) >= 8 AND min(e) < max(e), count(*), NULL)::DOUBLE AS n,
        avg(d ** 3) / nullif(avg(d ** 2), 0) ** 1.5 AS b1, avg(d ** 4) / nullif(avg(d ** 2), 0) ** 2 AS b2
    FROM (SELECT *, e - avg(e) OVER (PARTITION BY model_name, split) AS d FROM quotes)
    GROUP BY ALL
), terms AS (
    SELECT *, b1 * sqrt((n + 1) * (n + 3) / (6 * (n - 2))) AS y,
        3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9)) AS beta2,
        sqrt(2 * (beta2 - 1)) - 1 AS w2,
        (b2 - 3 * (n - 1) / (n + 1)) / sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))) AS x,
        6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))) AS q,
        6 + 8 / q * (2 / q + sqrt(1 + 4 / q ** 2)) AS a
    FROM shapes
), scores AS (
    SELECT *, asinh(y / sqrt(2 / (w2 - 1))) / sqrt(0.5 * ln(w2)) AS z1,
        (1 - 2 / (9 * a) - cbrt((1 - 2 / a) / (1 + x * sqrt(2 / (a - 4))))) / sqrt(2 / (9 * a)) AS z2
    FROM terms
)
SELECT model_name, split, n_rows, mean, std, min, max,
    z1 * z1 + z2 * z2 AS k2, round(exp(-k2 / 2), 12) AS p_value, p_value >= 0.05 AS is_normal
FROM scores
