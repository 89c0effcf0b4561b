WITH placed AS (
    SELECT offer_id, model_id, shop, status,
        count(*) OVER (PARTITION BY model_id, shop, status) AS group_size,
        row_number() OVER (PARTITION BY model_id, shop, status ORDER BY offer_id) AS place
    FROM offers
)
SELECT 'first' AS keep_mode, * EXCLUDE (place) FROM placed WHERE place = 1
UNION ALL
SELECT 'last', * EXCLUDE (place) FROM placed WHERE place = group_size
UNION ALL
SELECT 'none', * EXCLUDE (place) FROM placed WHERE group_size = 1
