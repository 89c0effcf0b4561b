WITH cleaned AS (
    SELECT offer_id, title,
        IF(isfinite(ram_gb), ram_gb::DOUBLE, NULL) AS ram_gb,
        IF(isfinite(storage_gb), storage_gb::DOUBLE, NULL) AS storage_gb,
        IF(isfinite(cpu_speed), cpu_speed::DOUBLE, NULL) AS cpu_speed,
        IF(isfinite(screen), screen::DOUBLE, NULL) AS screen,
        IF(isfinite(weight_kg), weight_kg::DOUBLE, NULL) AS weight_kg
    FROM offers
), edges AS (
    SELECT DISTINCT edge
    FROM (
        SELECT unnest(quantile_cont(weight_kg, [0.2, 0.4, 0.6, 0.8])) AS edge,
            min(weight_kg) AS lo, max(weight_kg) AS hi
        FROM cleaned
    )
    WHERE lo < edge AND edge < hi
)
SELECT offer_id,
    ram_gb * cpu_speed AS ram_gb_x_cpu_speed,
    ram_gb / nullif(cpu_speed, 0) AS ram_gb_div_cpu_speed,
    cpu_speed / nullif(ram_gb, 0) AS cpu_speed_div_ram_gb,
    ram_gb + cpu_speed AS ram_gb_plus_cpu_speed,
    ram_gb - cpu_speed AS ram_gb_minus_cpu_speed,
    cpu_speed - ram_gb AS cpu_speed_minus_ram_gb,
    screen ** 2 AS screen_pow2,
    screen ** 3 AS screen_pow3,
    ram_gb / nullif(storage_gb, 0) AS ram_gb_to_storage_gb_ratio,
    IF(storage_gb > -1, ln(1 + storage_gb), NULL) AS log_storage,
    coalesce(nullif(regexp_extract(title, '([0-9]+)', 1), '')::DOUBLE, 0) AS title_number,
    IF(weight_kg IS NULL, NULL, (SELECT count(*) FROM edges WHERE edge <= weight_kg + 1e-9))::INT AS weight_kg_binned
FROM cleaned
