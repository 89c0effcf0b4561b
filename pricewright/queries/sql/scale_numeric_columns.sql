WITH finite AS (
    SELECT offer_id, column_name, value::DOUBLE AS value
    FROM offers UNPIVOT (value FOR column_name IN (ram_gb, storage_gb, cpu_speed, screen, weight_kg))
    WHERE isfinite(value)
), scalers AS (
    SELECT column_name, unnest(['standard', 'minmax', 'robust']) AS method,
        unnest([avg(value), min(value), median(value)]) AS centre,
        unnest([
            IF(min(value) < max(value), stddev_pop(value), 0),
            max(value) - min(value),
            quantile_cont(value, 0.75) - quantile_cont(value, 0.25)
        ]) AS divisor
    FROM finite GROUP BY column_name
), scaled AS (
    SELECT offer_id, method, column_name, round((value - centre) / IF(divisor = 0, 1, divisor), 9) AS z
    FROM finite JOIN scalers USING (column_name)
)
SELECT offer_id, method,
    max(z) FILTER (column_name = 'ram_gb') AS ram_gb,
    max(z) FILTER (column_name = 'storage_gb') AS storage_gb,
    max(z) FILTER (column_name = 'cpu_speed') AS cpu_speed,
    max(z) FILTER (column_name = 'screen') AS screen,
    max(z) FILTER (column_name = 'weight_kg') AS weight_kg
FROM (SELECT offer_id, unnest(['standard', 'minmax', 'robust']) AS method FROM offers)
LEFT JOIN scaled USING (offer_id, method)
GROUP BY offer_id, method
