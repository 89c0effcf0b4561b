WITH good AS (
    SELECT *, -list_avg(test_scores) AS error
    FROM search_trials
    WHERE len(test_scores) > 0 AND len(list_filter(test_scores, lambda s: isfinite(s))) = len(test_scores)
), settings AS (
    SELECT search_id, error, param_name, param_value::DOUBLE AS param_value
    FROM (SELECT search_id, error, params.* FROM good WHERE params IS NOT NULL)
    UNPIVOT INCLUDE NULLS (
        param_value FOR param_name IN (alpha, l1_ratio, learning_rate, max_depth, min_samples_leaf, n_estimators)
    )
    QUALIFY count(param_value) OVER (PARTITION BY search_id, param_name) > 0
)
SELECT search_id, param_name,
    row_number() OVER (
        PARTITION BY search_id, param_name ORDER BY round(avg(error), 6), param_value NULLS LAST
    )::INT AS position,
    param_value, count(*) AS n_trials, avg(error) AS mean_error
FROM settings
GROUP BY search_id, param_name, param_value
QUALIFY position <= 10
