WITH finite AS (
    SELECT offer_id, column_name, value::DOUBLE AS value
    FROM offers UNPIVOT (value FOR column_name IN (ram_gb, storage_gb, cpu_speed, screen, weight_kg, final_price))
    WHERE isfinite(value)
), binned AS (
    SELECT offer_id, column_name,
        list_position(['ram_gb', 'storage_gb', 'cpu_speed', 'screen', 'weight_kg', 'final_price'], column_name)
            AS place,
        IF(lo = hi, 0, least(29, floor(30 * (value - lo) / (hi - lo) + 1e-9)))::INT AS bin
    FROM finite
    JOIN (SELECT column_name, min(value) AS lo, max(value) AS hi FROM finite GROUP BY ALL) USING (column_name)
)
SELECT a.column_name AS column_a, b.column_name AS column_b, a.bin AS bin_a, b.bin AS bin_b, count(*) AS n_rows
FROM binned a JOIN binned b ON a.offer_id = b.offer_id AND a.place < b.place
GROUP BY ALL
