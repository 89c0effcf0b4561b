WITH cleaned AS (
    SELECT * REPLACE (
        IF(isfinite(ram_gb), ram_gb::DOUBLE, NULL) AS ram_gb,
        IF(isfinite(storage_gb), storage_gb::DOUBLE, NULL) AS storage_gb,
        IF(isfinite(cpu_speed), cpu_speed::DOUBLE, NULL) AS cpu_speed,
        IF(isfinite(screen), screen::DOUBLE, NULL) AS screen,
        IF(isfinite(weight_kg), weight_kg::DOUBLE, NULL) AS weight_kg
    )
    FROM offers
), labels AS (
    SELECT column_name, category
    FROM offers UNPIVOT (category FOR column_name IN (status, brand, segment, storage_type, gpu))
), modes AS (
    SELECT column_name, first(category ORDER BY n DESC, category) AS mode
    FROM (SELECT column_name, category, count(*) AS n FROM labels GROUP BY ALL)
    GROUP BY ALL
)
SELECT offer_id,
    IF(2 * count(ram_gb) OVER () < count(*) OVER (), NULL,
        coalesce(ram_gb, avg(ram_gb) OVER ())) AS ram_gb,
    IF(2 * count(storage_gb) OVER () < count(*) OVER (), NULL,
        coalesce(storage_gb, avg(storage_gb) OVER ())) AS storage_gb,
    IF(2 * count(cpu_speed) OVER () < count(*) OVER (), NULL,
        coalesce(cpu_speed, avg(cpu_speed) OVER ())) AS cpu_speed,
    IF(2 * count(screen) OVER () < count(*) OVER (), NULL,
        coalesce(screen, avg(screen) OVER ())) AS screen,
    IF(2 * count(weight_kg) OVER () < count(*) OVER (), NULL,
        coalesce(weight_kg, avg(weight_kg) OVER ())) AS weight_kg,
    IF(2 * count(status) OVER () < count(*) OVER (), NULL,
        coalesce(status, (SELECT mode FROM modes WHERE column_name = 'status'))) AS status,
    IF(2 * count(brand) OVER () < count(*) OVER (), NULL,
        coalesce(brand, (SELECT mode FROM modes WHERE column_name = 'brand'))) AS brand,
    IF(2 * count(segment) OVER () < count(*) OVER (), NULL,
        coalesce(segment, (SELECT mode FROM modes WHERE column_name = 'segment'))) AS segment,
    IF(2 * count(storage_type) OVER () < count(*) OVER (), NULL,
        coalesce(storage_type, (SELECT mode FROM modes WHERE column_name = 'storage_type'))) AS storage_type,
    IF(2 * count(gpu) OVER () < count(*) OVER (), NULL,
        coalesce(gpu, (SELECT mode FROM modes WHERE column_name = 'gpu'))) AS gpu,
    shop
FROM cleaned
