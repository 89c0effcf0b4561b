WITH priced AS (
    SELECT offer_id, model_id, shop,
        IF(model_id IS NOT NULL AND isfinite(final_price), final_price, NULL) AS model_id_price,
        IF(shop IS NOT NULL AND isfinite(final_price), final_price, NULL) AS shop_price
    FROM offers
)
SELECT offer_id,
    avg(model_id_price) OVER (PARTITION BY model_id) AS final_price_by_model_id_mean,
    stddev_samp(model_id_price) OVER (PARTITION BY model_id) AS final_price_by_model_id_std,
    min(model_id_price) OVER (PARTITION BY model_id) AS final_price_by_model_id_min,
    max(model_id_price) OVER (PARTITION BY model_id) AS final_price_by_model_id_max,
    avg(shop_price) OVER (PARTITION BY shop) AS final_price_by_shop_mean,
    stddev_samp(shop_price) OVER (PARTITION BY shop) AS final_price_by_shop_std,
    min(shop_price) OVER (PARTITION BY shop) AS final_price_by_shop_min,
    max(shop_price) OVER (PARTITION BY shop) AS final_price_by_shop_max
FROM priced
