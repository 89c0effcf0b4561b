WITH finite AS (
    SELECT offer_id, column_name, value::DOUBLE AS value
    FROM offers UNPIVOT (value FOR column_name IN (ram_gb, storage_gb, cpu_speed, screen, weight_kg))
    WHERE isfinite(value)
), treated AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM finite GROUP BY ALL
    HAVING greatest(max(value) - avg(value), avg(value) - min(value)) > 3 * stddev_samp(value)
), pulled AS (
    SELECT *, least(greatest(value, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) AS kept
    FROM finite LEFT JOIN treated USING (column_name)
)
SELECT offer_id,
    max(kept) FILTER (column_name = 'ram_gb') AS ram_gb,
    max(kept) FILTER (column_name = 'storage_gb') AS storage_gb,
    max(kept) FILTER (column_name = 'cpu_speed') AS cpu_speed,
    max(kept) FILTER (column_name = 'screen') AS screen,
    max(kept) FILTER (column_name = 'weight_kg') AS weight_kg
FROM (SELECT offer_id FROM offers) LEFT JOIN pulled USING (offer_id)
GROUP BY offer_id
