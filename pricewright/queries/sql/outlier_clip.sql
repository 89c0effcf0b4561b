WITH finite AS (
    SELECT offer_id, column_name, value::DOUBLE AS value
    FROM offers UNPIVOT (value FOR column_name IN (ram_gb, storage_gb, cpu_speed, screen, weight_kg))
    WHERE isfinite(value)
), bounds AS (
    SELECT column_name, avg(value) - 3 * stddev_samp(value) AS lo, avg(value) + 3 * stddev_samp(value) AS hi
    FROM finite GROUP BY ALL HAVING min(value) < max(value)
), clipped AS (
    SELECT *, least(greatest(value, lo), hi) AS kept FROM finite LEFT JOIN bounds USING (column_name)
)
SELECT offer_id,
    max(kept) FILTER (column_name = 'ram_gb') AS ram_gb,
    max(kept) FILTER (column_name = 'storage_gb') AS storage_gb,
    max(kept) FILTER (column_name = 'cpu_speed') AS cpu_speed,
    max(kept) FILTER (column_name = 'screen') AS screen,
    max(kept) FILTER (column_name = 'weight_kg') AS weight_kg,
    (count(*) FILTER (kept != value))::INT AS n_clipped
FROM (SELECT offer_id FROM offers) LEFT JOIN clipped USING (offer_id)
GROUP BY offer_id
