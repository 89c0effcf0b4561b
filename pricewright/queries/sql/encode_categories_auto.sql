WITH cells AS (
    SELECT offer_id, unnest(range(6)) AS block,
        unnest([in_stock::VARCHAR, touch::INT::VARCHAR, status, brand, segment, storage_type]) AS cell
    FROM offers
), blocks AS (
    SELECT block, count(DISTINCT cell) AS n_values, count(cell) = count(*) AS is_complete,
        list_sort(list(DISTINCT cell) FILTER (cell IS NOT NULL)) AS known,
        list_sort(list(DISTINCT coalesce(cell, 'nan'))) AS texts
    FROM cells GROUP BY block
)
SELECT offer_id, flatten(list(CASE
    WHEN n_values <= 1 THEN []
    WHEN n_values = 2 AND is_complete AND block < 2 THEN [cell::INT]
    WHEN n_values < 10 THEN list_transform(known[2:], lambda v: (v IS NOT DISTINCT FROM cell)::INT)
    ELSE [list_position(texts, coalesce(cell, 'nan')) - 1]
END ORDER BY block))::INT[] AS encoded
FROM cells JOIN blocks USING (block)
GROUP BY offer_id
