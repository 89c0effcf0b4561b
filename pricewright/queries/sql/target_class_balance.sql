WITH labels AS (
    SELECT column_name, category
    FROM offers UNPIVOT (category FOR column_name IN (status, segment, brand))
)
SELECT column_name AS target_column, category AS class_value, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER target AS share,
    count(*) OVER target AS n_classes,
    count(*) OVER target < 10 AS is_classification
FROM labels
GROUP BY column_name, category
WINDOW target AS (PARTITION BY column_name)
