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
), found AS (
    SELECT column_a, column_b, place, count(x) AS n_pairs,
        IF(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS corr
    FROM pairs LEFT JOIN points USING (column_a, column_b)
    GROUP BY ALL
)
SELECT * EXCLUDE (place), row_number() OVER (ORDER BY round(abs(corr), 9) DESC NULLS LAST, place)::INT AS position
FROM found
