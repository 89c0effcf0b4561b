WITH cleaned AS (
    SELECT offer_id,
        IF(isfinite(ram_gb), ram_gb::DOUBLE, NULL) AS ram_gb,
        IF(isfinite(storage_gb), storage_gb::DOUBLE, NULL) AS storage_gb,
        IF(isfinite(weight_kg), weight_kg::DOUBLE, NULL) AS weight_kg,
        CASE WHEN regexp_full_match(battery_wh, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(battery_wh AS DOUBLE)) THEN battery_wh::DOUBLE END AS battery_wh
    FROM offers
)
SELECT offer_id,
    ram_gb * storage_gb AS ram_gb_x_storage_gb,
    ram_gb / nullif(storage_gb, 0) AS ram_gb_div_storage_gb,
    storage_gb / nullif(ram_gb, 0) AS storage_gb_div_ram_gb,
    ram_gb + storage_gb AS ram_gb_plus_storage_gb,
    ram_gb - storage_gb AS ram_gb_minus_storage_gb,
    storage_gb - ram_gb AS storage_gb_minus_ram_gb,
    ram_gb * weight_kg AS ram_gb_x_weight_kg,
    ram_gb / nullif(weight_kg, 0) AS ram_gb_div_weight_kg,
    weight_kg / nullif(ram_gb, 0) AS weight_kg_div_ram_gb,
    ram_gb + weight_kg AS ram_gb_plus_weight_kg,
    ram_gb - weight_kg AS ram_gb_minus_weight_kg,
    weight_kg - ram_gb AS weight_kg_minus_ram_gb,
    ram_gb * battery_wh AS ram_gb_x_battery_wh,
    ram_gb / nullif(battery_wh, 0) AS ram_gb_div_battery_wh,
    battery_wh / nullif(ram_gb, 0) AS battery_wh_div_ram_gb,
    ram_gb + battery_wh AS ram_gb_plus_battery_wh,
    ram_gb - battery_wh AS ram_gb_minus_battery_wh,
    battery_wh - ram_gb AS battery_wh_minus_ram_gb,
    storage_gb * weight_kg AS storage_gb_x_weight_kg,
    storage_gb / nullif(weight_kg, 0) AS storage_gb_div_weight_kg,
    weight_kg / nullif(storage_gb, 0) AS weight_kg_div_storage_gb,
    storage_gb + weight_kg AS storage_gb_plus_weight_kg,
    storage_gb - weight_kg AS storage_gb_minus_weight_kg,
    weight_kg - storage_gb AS weight_kg_minus_storage_gb,
    storage_gb * battery_wh AS storage_gb_x_battery_wh,
    storage_gb / nullif(battery_wh, 0) AS storage_gb_div_battery_wh,
    battery_wh / nullif(storage_gb, 0) AS battery_wh_div_storage_gb,
    storage_gb + battery_wh AS storage_gb_plus_battery_wh,
    storage_gb - battery_wh AS storage_gb_minus_battery_wh,
    battery_wh - storage_gb AS battery_wh_minus_storage_gb,
    weight_kg * battery_wh AS weight_kg_x_battery_wh,
    weight_kg / nullif(battery_wh, 0) AS weight_kg_div_battery_wh,
    battery_wh / nullif(weight_kg, 0) AS battery_wh_div_weight_kg,
    weight_kg + battery_wh AS weight_kg_plus_battery_wh,
    weight_kg - battery_wh AS weight_kg_minus_battery_wh,
    battery_wh - weight_kg AS battery_wh_minus_weight_kg
FROM cleaned
