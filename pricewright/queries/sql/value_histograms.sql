WITH finite AS (
    SELECT column_name, value::DOUBLE AS value
    FROM offers UNPIVOT (value FOR column_name IN (final_price, weight_kg))
    WHERE isfinite(value)
), scaled AS (
    SELECT column_name, 'linear' AS scale, value AS x FROM finite
    UNION ALL
    SELECT column_name, 'log', IF(value > 0, ln(value), NULL) FROM finite
    QUALIFY min(value) OVER (PARTITION BY column_name) > 0
), ranges AS (
    SELECT column_name, scale,
        min(x) - IF(min(x) = max(x), 0.5, 0) AS lo, max(x) + IF(min(x) = max(x), 0.5, 0) AS hi
    FROM scaled GROUP BY ALL
), counts AS (
    SELECT column_name, scale, least(29, floor(30 * (x - lo) / (hi - lo) + 1e-9))::INT AS bin, count(*) AS n
    FROM scaled JOIN ranges USING (column_name, scale) GROUP BY ALL
)
SELECT column_name, scale, bin,
    round(lo + bin * (hi - lo) / 30, 9) AS bin_start,
    round(lo + (bin + 1) * (hi - lo) / 30, 9) AS bin_end,
    coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(30))::INT AS bin FROM ranges)
LEFT JOIN counts USING (column_name, scale, bin)
