WITH used AS (
    SELECT * FROM tier_guesses WHERE model_name IS NOT NULL AND actual_tier IS NOT NULL AND guessed_tier IS NOT NULL
), actual AS (
    SELECT model_name, actual_tier AS tier, count(*) AS n, count(*) FILTER (actual_tier = guessed_tier) AS hits
    FROM used GROUP BY ALL
), guessed AS (
    SELECT model_name, guessed_tier AS tier, count(*) AS n_guessed FROM used GROUP BY ALL
), agreement AS (
    SELECT model_name, sum(n)::BIGINT AS n_rows, sum(hits) / sum(n) AS accuracy,
        sum(n * 2 * hits / (n + coalesce(n_guessed, 0))) / sum(n) AS weighted_f1
    FROM actual LEFT JOIN guessed USING (model_name, tier) GROUP BY ALL
), scores AS (
    SELECT model_name, actual_tier, unnest(['budget', 'mid', 'premium']) AS tier,
        unnest([p_budget, p_mid, p_premium]) AS score
    FROM used
), ranked AS (
    SELECT model_name, tier, (actual_tier = tier)::INT AS member, (rank() OVER curve + count(*) OVER curve) / 2 AS rank
    FROM scores
    WHERE isfinite(score)
    WINDOW curve AS (PARTITION BY model_name, tier ORDER BY score)
), areas AS (
    SELECT model_name, tier,
        (sum(rank * member) - sum(member) * (sum(member) + 1) / 2) / nullif(sum(member) * sum(1 - member), 0) AS area
    FROM ranked GROUP BY ALL
)
SELECT *, (auc_budget + auc_mid + auc_premium) / 3 AS macro_auc
FROM agreement
LEFT JOIN (
    SELECT model_name, max(area) FILTER (tier = 'budget') AS auc_budget,
        max(area) FILTER (tier = 'mid') AS auc_mid, max(area) FILTER (tier = 'premium') AS auc_premium
    FROM areas GROUP BY ALL
) USING (model_name)
