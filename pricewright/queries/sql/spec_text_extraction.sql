SELECT laptop_id,
    coalesce(nullif(regexp_extract(ram, '([0-9]+)GB', 1), '')::DOUBLE, 0) AS ram_gb,
    coalesce(nullif(regexp_extract(memory, '([0-9]+)GB SSD', 1), '')::DOUBLE, 0) AS ssd_gb,
    coalesce(nullif(regexp_extract(cpu, '([0-9]+(?:\.[0-9]+)?)GHz', 1), '')::DOUBLE, 0) AS cpu_ghz,
    coalesce(nullif(regexp_extract(weight, '([0-9]+(?:\.[0-9]+)?)kg', 1), '')::DOUBLE, 0) AS weight_kg,
    coalesce(nullif(regexp_extract(screenresolution, '([0-9]+)x([0-9]+)', 1), '')::DOUBLE, 0) AS res_x,
    coalesce(nullif(regexp_extract(screenresolution, '([0-9]+)x([0-9]+)', 2), '')::DOUBLE, 0) AS res_y,
    CASE
        WHEN memory ILIKE '%ssd%' THEN 'SSD'
        WHEN memory ILIKE '%hdd%' THEN 'HDD'
        WHEN memory ILIKE '%emmc%' THEN 'eMMC'
        WHEN memory ILIKE '%hybrid%' THEN 'Hybrid'
        ELSE 'Other'
    END AS storage_kind,
    IF(screenresolution ILIKE '%touch%', 1, 0) AS is_touch,
    IF(screenresolution ILIKE '%ips%', 1, 0) AS is_ips
FROM laptops
