WITH good AS (
    SELECT *, -list_avg(test_scores) AS error
    FROM search_trials
    WHERE len(test_scores) > 0 AND len(list_filter(test_scores, lambda s: isfinite(s))) = len(test_scores)
)
SELECT model_name, method, count(*) OVER (PARTITION BY model_name, method) AS n_trials,
    trial_id AS best_trial_id, error AS best_error, params.*,
    method = IF(bool_or(method = 'grid') OVER (PARTITION BY model_name), 'grid', 'random') AS is_kept
FROM good
QUALIFY row_number() OVER (PARTITION BY model_name, method ORDER BY round(error, 6), trial_id) = 1
