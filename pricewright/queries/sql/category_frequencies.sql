WITH labels AS (
    SELECT column_name, category
    FROM offers UNPIVOT (category FOR column_name IN (brand, segment, storage_type, gpu, shop))
), counts AS (
    SELECT column_name, category, count(*) AS n_rows, (SELECT count(*) FROM offers) AS n
    FROM labels GROUP BY column_name, category
)
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category)::INT AS position,
    category, n_rows,
    ((20000 * n_rows + n) // (2 * n) - ((20000 * n_rows) % (4 * n) = n)::INT) / 100 AS percent
FROM counts
QUALIFY position <= 10
