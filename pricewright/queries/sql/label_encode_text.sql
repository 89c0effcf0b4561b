SELECT offer_id,
    dense_rank() OVER (ORDER BY coalesce(shop, 'nan')) - 1 AS shop_code,
    dense_rank() OVER (ORDER BY coalesce(title, 'nan')) - 1 AS title_code
FROM offers
