WITH priced AS (
    SELECT *, offer_id % 5 != 0 AS trains FROM offers WHERE isfinite(final_price)
), numbers AS (
    SELECT offer_id, trains, column_name, IF(isfinite(value), value::DOUBLE, NULL) AS x
    FROM priced UNPIVOT INCLUDE NULLS (value FOR column_name IN (ram_gb, storage_gb, cpu_speed, screen, weight_kg))
), filled AS (
    SELECT * REPLACE (coalesce(x, avg(x) FILTER (trains) OVER (PARTITION BY column_name), 0) AS x) FROM numbers
), clipped AS (
    SELECT offer_id, trains, column_name, least(greatest(x, mean - 3 * std), mean + 3 * std) AS x
    FROM filled
    JOIN (SELECT column_name, avg(x) AS mean, stddev_samp(x) AS std FROM filled WHERE trains GROUP BY ALL)
    USING (column_name)
), scaled AS (
    SELECT offer_id, column_name, round((x - mean) / IF(std < 1e-12, 1, std), 9) + 0 AS z
    FROM clipped
    JOIN (SELECT column_name, avg(x) AS mean, stddev_pop(x) AS std FROM clipped WHERE trains GROUP BY ALL)
    USING (column_name)
), cells AS (
    SELECT offer_id, trains, unnest(range(5)) AS block,
        unnest([status, brand, segment, storage_type, touch::VARCHAR]) AS cell
    FROM priced
), blocks AS (
    SELECT block, list(cell ORDER BY cell) AS known, first(cell ORDER BY n DESC, cell) AS mode
    FROM (SELECT block, cell, count(*) AS n FROM cells WHERE trains AND cell IS NOT NULL GROUP BY ALL)
    GROUP BY block
), encoded AS (
    SELECT offer_id,
        flatten(list(list_transform(known, lambda v: (v = coalesce(cell, mode))::INT) ORDER BY block)) AS onehot
    FROM cells LEFT JOIN blocks USING (block)
    GROUP BY offer_id
)
SELECT offer_id, IF(trains, 'train', 'test') AS split,
    max(z) FILTER (column_name = 'ram_gb') AS ram_gb,
    max(z) FILTER (column_name = 'storage_gb') AS storage_gb,
    max(z) FILTER (column_name = 'cpu_speed') AS cpu_speed,
    max(z) FILTER (column_name = 'screen') AS screen,
    max(z) FILTER (column_name = 'weight_kg') AS weight_kg,
    onehot, final_price
FROM (SELECT offer_id, trains, final_price FROM priced) JOIN encoded USING (offer_id) JOIN scaled USING (offer_id)
GROUP BY offer_id, trains, onehot, final_price
