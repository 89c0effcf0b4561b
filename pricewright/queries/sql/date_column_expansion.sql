WITH judged AS (
    SELECT offer_id, listed_at, release_date,
        bool_and(regexp_full_match(release_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
            AND TRY_CAST(release_date AS TIMESTAMP) IS NOT NULL) FILTER (release_date IS NOT NULL) OVER () AS is_date
    FROM offers
), dated AS (
    SELECT *, IF(is_date, TRY_CAST(release_date AS TIMESTAMP), NULL) AS released FROM judged
)
SELECT offer_id,
    year(listed_at)::INT AS listed_at_year,
    month(listed_at)::INT AS listed_at_month,
    day(listed_at)::INT AS listed_at_day,
    isodow(listed_at)::INT - 1 AS listed_at_dayofweek,
    quarter(listed_at)::INT AS listed_at_quarter,
    IF(isodow(listed_at) >= 6, 1, 0) AS listed_at_is_weekend,
    IF(max(hour(listed_at) + minute(listed_at)) OVER () > 0, hour(listed_at), NULL)::INT AS listed_at_hour,
    IF(max(hour(listed_at) + minute(listed_at)) OVER () > 0, minute(listed_at), NULL)::INT AS listed_at_minute,
    year(released)::INT AS release_date_year,
    month(released)::INT AS release_date_month,
    day(released)::INT AS release_date_day,
    isodow(released)::INT - 1 AS release_date_dayofweek,
    quarter(released)::INT AS release_date_quarter,
    IF(is_date, IF(isodow(released) >= 6, 1, 0), NULL) AS release_date_is_weekend,
    IF(max(hour(released) + minute(released)) OVER () > 0, hour(released), NULL)::INT AS release_date_hour,
    IF(max(hour(released) + minute(released)) OVER () > 0, minute(released), NULL)::INT AS release_date_minute
FROM dated
