WITH checked AS (
    SELECT trial_id, search_id,
        IF(len(test_scores) > 0 AND len(list_filter(test_scores, lambda s: isfinite(s))) = len(test_scores),
            test_scores, NULL) AS test,
        IF(len(train_scores) > 0 AND len(list_filter(train_scores, lambda s: isfinite(s))) = len(train_scores),
            train_scores, NULL) AS train
    FROM search_trials
), errors AS (
    SELECT trial_id, search_id, -list_avg(test) AS test_error, list_stddev_pop(test) AS test_std,
        -list_avg(train) AS train_error, list_stddev_pop(train) AS train_std
    FROM checked
)
SELECT *, rank() OVER (PARTITION BY search_id ORDER BY round(test_error, 6) NULLS LAST) AS position,
    test_error IS NOT NULL
        AND row_number() OVER (PARTITION BY search_id ORDER BY round(test_error, 6) NULLS LAST, trial_id) = 1 AS is_best
FROM errors
