WITH cells AS (
    SELECT offer_id, column_name, IF(isfinite(value), value::DOUBLE, NULL) AS value
    FROM offers UNPIVOT INCLUDE NULLS (value FOR column_name IN (final_price, weight_kg))
), borders AS (
    SELECT column_name, IF(lo = hi, [lo], list_transform(range(6), lambda k: lo + k * (hi - lo) / 5)) AS edges
    FROM (SELECT column_name, min(value) AS lo, max(value) AS hi FROM cells GROUP BY ALL)
), binned AS (
    SELECT *, IF(value IS NULL, NULL, len(list_filter(edges[2:-2], lambda e: e <= value + 1e-9)))::INT AS bin
    FROM cells JOIN borders USING (column_name)
)
SELECT offer_id, column_name, bin,
    printf('%.2f-%.2f', edges[bin + 1], edges[least(bin + 2, len(edges))]) AS label
FROM binned
