WITH cleaned AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(battery_wh, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(battery_wh AS DOUBLE)) THEN battery_wh::DOUBLE END AS battery_wh,
        IF(isfinite(ram_gb), ram_gb::DOUBLE, NULL) AS ram_gb,
        IF(isfinite(storage_gb), storage_gb::DOUBLE, NULL) AS storage_gb,
        IF(isfinite(cpu_speed), cpu_speed::DOUBLE, NULL) AS cpu_speed,
        IF(isfinite(screen), screen::DOUBLE, NULL) AS screen,
        IF(isfinite(weight_kg), weight_kg::DOUBLE, NULL) AS weight_kg
    )
    FROM offers
)
SELECT offer_id,
    coalesce(battery_wh, median(battery_wh) OVER ()) AS battery_wh,
    coalesce(ram_gb, median(ram_gb) OVER ()) AS ram_gb,
    coalesce(storage_gb, 0) AS storage_gb,
    coalesce(cpu_speed, median(cpu_speed) OVER ()) AS cpu_speed,
    coalesce(screen, median(screen) OVER ()) AS screen,
    coalesce(weight_kg, median(weight_kg) OVER ()) AS weight_kg,
    coalesce(brand, 'Unknown') AS brand,
    coalesce(storage_type, 'Unknown') AS storage_type,
    coalesce(gpu, 'Unknown') AS gpu
FROM cleaned
