WITH offer_values AS (
    SELECT * REPLACE (
        IF(isnan(cpu_speed), NULL, IF(cpu_speed = 0, 0, cpu_speed)) AS cpu_speed,
        IF(isnan(screen), NULL, IF(screen = 0, 0, screen)) AS screen,
        IF(isnan(weight_kg), NULL, IF(weight_kg = 0, 0, weight_kg)) AS weight_kg,
        IF(isnan(final_price), NULL, IF(final_price = 0, 0, final_price)) AS final_price
    )
    FROM offers
), laptop_values AS (
    SELECT * REPLACE (
        IF(isnan(inches), NULL, IF(inches = 0, 0, inches)) AS inches,
        IF(isnan(price), NULL, IF(price = 0, 0, price)) AS price
    )
    FROM laptops
), cells AS (
    SELECT 'offers' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM offer_values) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'laptops', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM laptop_values) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), stored AS (
    SELECT 'offers' AS table_name, column_name, column_type AS stored_as FROM (DESCRIBE offers)
    UNION ALL
    SELECT 'laptops', column_name, column_type FROM (DESCRIBE laptops)
), facts AS (
    SELECT table_name, column_name, stored_as, count(DISTINCT cell) AS n_distinct, count(cell) < count(*) AS has_gaps,
        count(*) FILTER (regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(cell AS DOUBLE))) / count(*) AS share,
        bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
            AND TRY_CAST(cell AS TIMESTAMP) IS NOT NULL) FILTER (cell IS NOT NULL) AS all_dates
    FROM cells JOIN stored USING (table_name, column_name)
    GROUP BY ALL
)
SELECT table_name, column_name,
    CASE
        WHEN stored_as LIKE 'TIMESTAMP%' THEN 'datetime'
        WHEN stored_as != 'VARCHAR' AND n_distinct + has_gaps::INT <= 2 THEN 'binary'
        WHEN stored_as != 'VARCHAR' THEN IF(column_name LIKE '%id', 'id', 'numeric')
        WHEN share >= 0.7 THEN 'numeric'
        WHEN all_dates THEN 'datetime'
        WHEN n_distinct <= 2 THEN 'binary'
        WHEN n_distinct <= 20 THEN 'categorical'
        ELSE IF(column_name LIKE '%id', 'id', 'text')
    END AS column_type,
    n_distinct, IF(stored_as = 'VARCHAR', share, NULL) AS numeric_share
FROM facts
