WITH cells AS (
    SELECT offer_id, column_name, IF(isfinite(value), value::DOUBLE, NULL) AS value
    FROM offers UNPIVOT INCLUDE NULLS (value FOR column_name IN (final_price, ram_gb))
), borders AS (
    SELECT column_name, list_filter(q, lambda e, i: i = 1 OR e - q[i - 1] > 1e-8) AS edges
    FROM (SELECT column_name, quantile_cont(value, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS q FROM cells GROUP BY ALL)
), binned AS (
    SELECT *, IF(value IS NULL, NULL, len(list_filter(edges[2:-2], lambda e: e <= value + 1e-9)))::INT AS bin
    FROM cells JOIN borders USING (column_name)
)
SELECT offer_id, column_name, bin,
    printf('%.2f-%.2f', edges[bin + 1], edges[least(bin + 2, len(edges))]) AS label
FROM binned
