WITH finite AS (
    SELECT offer_id, column_name, value::DOUBLE AS value
    FROM offers UNPIVOT (value FOR column_name IN (ram_gb, storage_gb, cpu_speed, screen, weight_kg, final_price))
    WHERE isfinite(value)
), spreads AS (
    SELECT column_name, avg(value) AS mean, stddev_pop(value) AS deviation
    FROM finite GROUP BY ALL HAVING min(value) < max(value)
)
SELECT column_name, offer_id, value, (value - mean) / deviation AS z
FROM finite JOIN spreads USING (column_name)
WHERE abs(z) > 3
