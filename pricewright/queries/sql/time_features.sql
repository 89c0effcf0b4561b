WITH timed AS (
    SELECT offer_id, listed_at AS t, IF(max(hour(listed_at)) OVER () > 0, listed_at, NULL) AS clock FROM offers
), parts AS (
    SELECT offer_id, year(t)::INT AS year, month(t)::INT AS month, day(t)::INT AS day,
        isodow(t)::INT - 1 AS dayofweek, quarter(t)::INT AS quarter,
        hour(clock)::INT AS hour, minute(clock)::INT AS minute, second(clock)::INT AS second
    FROM timed
)
SELECT *,
    round(sin(2 * pi() * month / 12), 9) + 0 AS month_sin,
    round(cos(2 * pi() * month / 12), 9) + 0 AS month_cos,
    round(sin(2 * pi() * dayofweek / 7), 9) + 0 AS dayofweek_sin,
    round(cos(2 * pi() * dayofweek / 7), 9) + 0 AS dayofweek_cos,
    round(sin(2 * pi() * hour / 24), 9) + 0 AS hour_sin,
    round(cos(2 * pi() * hour / 24), 9) + 0 AS hour_cos,
    IF(dayofweek >= 5, 1, 0) AS is_weekend
FROM parts
