WITH RECURSIVE clipped AS (
    SELECT pu_location_id, do_location_id, count(*) AS trips, list(fare_amount) AS fares,
        0 AS rounds
    FROM ${stg_trips}
    WHERE isfinite(fare_amount)
    GROUP BY pu_location_id, do_location_id
    UNION ALL
    SELECT pu_location_id, do_location_id, trips,
        [fare FOR fare IN fares IF abs(fare - mean) <= reach], rounds + 1
    FROM (SELECT *, list_avg(fares) AS mean, 3 * list_stddev_pop(fares) + 0.01 AS reach
          FROM clipped)
    WHERE greatest(list_max(fares) - mean, mean - list_min(fares)) > reach
)
SELECT pu_location_id, do_location_id, trips, len(fares) AS kept_trips,
    list_avg(fares) AS usual_fare, list_min(fares) AS lowest_fare, list_max(fares) AS highest_fare,
    rounds
FROM clipped
QUALIFY rounds = max(rounds) OVER (PARTITION BY pu_location_id, do_location_id)
