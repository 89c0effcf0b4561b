WITH content AS (
    SELECT * REPLACE (
        IF(isnan(cpu_speed), NULL, IF(cpu_speed = 0, 0, cpu_speed)) AS cpu_speed,
        IF(isnan(screen), NULL, IF(screen = 0, 0, screen)) AS screen,
        IF(isnan(weight_kg), NULL, IF(weight_kg = 0, 0, weight_kg)) AS weight_kg,
        IF(isnan(final_price), NULL, IF(final_price = 0, 0, final_price)) AS final_price
    )
    FROM offers
)
SELECT first_id AS offer_id, n_copies
FROM (SELECT * EXCLUDE (offer_id), min(offer_id) AS first_id, count(*) AS n_copies FROM content GROUP BY ALL)
