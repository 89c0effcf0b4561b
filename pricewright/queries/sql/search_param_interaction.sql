WITH good AS (
    SELECT *, -list_avg(test_scores) AS error
    FROM search_trials
    WHERE len(test_scores) > 0 AND len(list_filter(test_scores, lambda s: isfinite(s))) = len(test_scores)
)
SELECT model_name, params.n_estimators, coalesce(params.max_depth::VARCHAR, 'None') AS max_depth,
    count(*) AS n_trials, avg(error) AS mean_error
FROM good
WHERE params.n_estimators IS NOT NULL
GROUP BY ALL
