SELECT unnest([4, 6, 11, 12]) AS request_no, 'error' AS chart,
    NULL::VARCHAR[] AS columns_used, NULL::BIGINT AS n_rows
UNION ALL
SELECT 1, 'histogram', ['final_price'], count(*) FROM offers
WHERE isfinite(final_price)
UNION ALL
SELECT 2, 'count', ['brand'], count(*) FROM offers
WHERE brand IS NOT NULL
UNION ALL
SELECT 3, 'scatter', ['weight_kg', 'final_price'], count(*) FROM offers
WHERE isfinite(weight_kg) AND isfinite(final_price)
UNION ALL
SELECT 5, 'box', ['segment', 'final_price'], count(*) FROM offers
WHERE segment IS NOT NULL AND isfinite(final_price)
UNION ALL
SELECT 7, 'count', ['status', 'segment'], count(*) FROM offers
WHERE status IS NOT NULL AND segment IS NOT NULL
UNION ALL
SELECT 8, 'heatmap', ['ram_gb'], count(*) FROM offers
WHERE isfinite(ram_gb)
UNION ALL
SELECT 9, 'pair', ['screen', 'weight_kg'], count(*) FROM offers
WHERE isfinite(screen) AND isfinite(weight_kg)
UNION ALL
SELECT 10, 'line', ['ram_gb', 'final_price'], count(*) FROM offers
WHERE isfinite(ram_gb) AND isfinite(final_price)
