-- The price per mile is the slope of the fare on the part of the miles that minutes do not explain.
WITH metered AS (
    SELECT strftime(pickup_date, '%Y-%m') AS pickup_month, fare_amount AS fare,
        trip_distance AS miles, trip_duration_sec / 60 AS minutes
    FROM ${measured_trips}
    WHERE rate_code_id = 1 AND isfinite(fare_amount) AND trip_distance <= 100
        AND trip_duration_sec BETWEEN 60 AND 10800
),
separated AS (
    SELECT *, miles - minutes * regr_slope(miles, minutes) OVER (PARTITION BY pickup_month) AS rest
    FROM metered
),
by_mile AS (
    SELECT *, regr_slope(fare, rest) OVER month AS per_mile
    FROM separated
    WHERE isfinite(rest)
    WINDOW month AS (PARTITION BY pickup_month)
    QUALIFY count(*) OVER month >= 30
        AND var_pop(rest) OVER month > 1e-12 * var_pop(miles) OVER month
),
by_minute AS (
    SELECT *,
        regr_slope(fare - per_mile * miles, minutes) OVER (PARTITION BY pickup_month) AS per_minute
    FROM by_mile
)
SELECT pickup_month, count(*) AS trips, avg(remainder) AS base_fare,
    any_value(per_mile) AS per_mile, any_value(per_minute) AS per_minute,
    stddev_pop(remainder) AS rmse
FROM (SELECT *, fare - per_mile * miles - per_minute * minutes AS remainder FROM by_minute)
GROUP BY pickup_month
