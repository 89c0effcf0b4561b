SELECT offer_id,
    IF(brand IS NOT NULL AND 100 * count(*) OVER (PARTITION BY brand) < count(*) OVER (),
        'Other', brand) AS brand,
    IF(storage_type IS NOT NULL AND 100 * count(*) OVER (PARTITION BY storage_type) < count(*) OVER (),
        'Other', storage_type) AS storage_type,
    IF(gpu IS NOT NULL AND 100 * count(*) OVER (PARTITION BY gpu) < count(*) OVER (),
        'Other', gpu) AS gpu,
    IF(shop IS NOT NULL AND 100 * count(*) OVER (PARTITION BY shop) < count(*) OVER (),
        'Other', shop) AS shop
FROM offers
