WITH numbered AS (
    SELECT unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM (SELECT ['ram_gb', 'storage_gb', 'cpu_speed', 'screen', 'weight_kg', 'final_price'] AS names)
), pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, 10 * a.place + b.place AS place
    FROM numbered a JOIN numbered b ON a.place < b.place
), finite AS (
    SELECT offer_id, column_name, value::DOUBLE AS value
    FROM offers UNPIVOT (value FOR column_name IN (ram_gb, storage_gb, cpu_speed, screen, weight_kg, final_price))
    WHERE isfinite(value)
), points AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.value AS x, b.value AS y
    FROM finite a JOIN finite b USING (offer_id)
), strengths AS (
    SELECT column_a, column_b, column_b = 'final_price' AS with_price,
        row_number() OVER (PARTITION BY with_price ORDER BY round(abs(corr(x, y)), 9) DESC, place) AS rank
    FROM pairs JOIN points USING (column_a, column_b)
    GROUP BY column_a, column_b, place
    HAVING min(x) < max(x) AND min(y) < max(y)
), features AS (
    SELECT 'interaction' AS kind,
        unnest([a || '_x_' || b, a || '_div_' || b, b || '_div_' || a,
            a || '_plus_' || b, a || '_minus_' || b, b || '_minus_' || a]) AS feature,
        unnest([x * y, x / nullif(y, 0), y / nullif(x, 0), x + y, x - y, y - x]) AS value
    FROM points p(a, b, x, y) JOIN strengths ON a = column_a AND b = column_b
    WHERE NOT with_price AND rank <= 5
    UNION ALL
    SELECT 'square', column_name || '^2', value * value
    FROM finite JOIN strengths ON column_name = column_a
    WHERE with_price AND rank <= 3
    UNION ALL
    SELECT 'ratio', column_a || '_to_' || column_b || '_ratio', x / nullif(y, 0)
    FROM pairs LEFT JOIN points USING (column_a, column_b)
    WHERE column_a IN ('ram_gb', 'storage_gb') AND column_b IN ('cpu_speed', 'screen')
)
SELECT feature, kind, count(value) AS n_values, avg(value) AS mean, min(value) AS min, max(value) AS max
FROM features
GROUP BY ALL
