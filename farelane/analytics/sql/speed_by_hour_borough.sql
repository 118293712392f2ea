SELECT pickup_borough, pickup_hour, count(*) AS trips,
    quantile_cont(trip_speed_mph, 0.1) AS p10_mph,
    quantile_cont(trip_speed_mph, 0.5) AS median_mph,
    quantile_cont(trip_speed_mph, 0.9) AS p90_mph
FROM ${zoned_trips}
WHERE isfinite(trip_distance) AND trip_duration_sec > 0
GROUP BY pickup_borough, pickup_hour
