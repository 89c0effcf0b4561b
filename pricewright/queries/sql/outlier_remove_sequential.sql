WITH cleaned AS (
    SELECT offer_id,
        IF(isfinite(ram_gb), ram_gb::DOUBLE, NULL) AS ram_gb,
        IF(isfinite(storage_gb), storage_gb::DOUBLE, NULL) AS storage_gb,
        IF(isfinite(cpu_speed), cpu_speed::DOUBLE, NULL) AS cpu_speed,
        IF(isfinite(screen), screen::DOUBLE, NULL) AS screen,
        IF(isfinite(weight_kg), weight_kg::DOUBLE, NULL) AS weight_kg,
        IF(isfinite(final_price), final_price::DOUBLE, NULL) AS final_price
    FROM offers
), after_ram_gb AS (
    SELECT * FROM cleaned
    QUALIFY (abs(ram_gb - avg(ram_gb) OVER ()) > 3 * stddev_samp(ram_gb) OVER ()
        AND min(ram_gb) OVER () < max(ram_gb) OVER ()) IS NOT TRUE
), after_storage_gb AS (
    SELECT * FROM after_ram_gb
    QUALIFY (abs(storage_gb - avg(storage_gb) OVER ()) > 3 * stddev_samp(storage_gb) OVER ()
        AND min(storage_gb) OVER () < max(storage_gb) OVER ()) IS NOT TRUE
), after_cpu_speed AS (
    SELECT * FROM after_storage_gb
    QUALIFY (abs(cpu_speed - avg(cpu_speed) OVER ()) > 3 * stddev_samp(cpu_speed) OVER ()
        AND min(cpu_speed) OVER () < max(cpu_speed) OVER ()) IS NOT TRUE
), after_screen AS (
    SELECT * FROM after_cpu_speed
    QUALIFY (abs(screen - avg(screen) OVER ()) > 3 * stddev_samp(screen) OVER ()
        AND min(screen) OVER () < max(screen) OVER ()) IS NOT TRUE
), after_weight_kg AS (
    SELECT * FROM after_screen
    QUALIFY (abs(weight_kg - avg(weight_kg) OVER ()) > 3 * stddev_samp(weight_kg) OVER ()
        AND min(weight_kg) OVER () < max(weight_kg) OVER ()) IS NOT TRUE
), after_final_price AS (
    SELECT * FROM after_weight_kg
    QUALIFY (abs(final_price - avg(final_price) OVER ()) > 3 * stddev_samp(final_price) OVER ()
        AND min(final_price) OVER () < max(final_price) OVER ()) IS NOT TRUE
)
SELECT * FROM after_final_price
