WITH content AS (
    SELECT * REPLACE (
        IF(isnan(cpu_speed), NULL, IF(cpu_speed = 0, 0, cpu_speed)) AS cpu_speed,
        IF(isnan(screen), NULL, IF(screen = 0, 0, screen)) AS screen,
        IF(isnan(weight_kg), NULL, IF(weight_kg = 0, 0, weight_kg)) AS weight_kg,
        IF(isnan(final_price), NULL, IF(final_price = 0, 0, final_price)) AS final_price
    )
    FROM offers
), gaps AS (
    SELECT column_name, n_present, (SELECT count(*) FROM offers) AS n
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM content) ON COLUMNS(*) INTO NAME column_name VALUE n_present)
)
SELECT column_name, n - n_present AS n_missing,
    ((20000 * n_missing + n) // (2 * n) - ((20000 * n_missing) % (4 * n) = n)::INT) / 100 AS percent,
    row_number() OVER (ORDER BY n_present, column_name)::INT AS position,
    (sum(n - n_present) OVER ())::BIGINT AS total_missing
FROM gaps
WHERE n_present < n
