WITH labels AS (
    SELECT IF(isfinite(final_price), final_price::DOUBLE, NULL) AS price, column_name, category
    FROM offers UNPIVOT (category FOR column_name IN (brand, segment, status, shop))
)
SELECT column_name, category, count(price) AS n_values, avg(price) AS mean, stddev_samp(price) AS std,
    min(price) AS min, max(price) AS max,
    row_number() OVER (
        PARTITION BY column_name ORDER BY round(avg(price), 6) DESC NULLS LAST, category
    )::INT AS position
FROM labels
GROUP BY column_name, category
