WITH events AS (
    SELECT pickup_borough, unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS moment,
        unnest([1, -1]) AS change
    FROM ${zoned_trips}
    WHERE trip_duration_sec > 0 AND trip_duration_sec <= 21600
),
levels AS (
    SELECT *, sum(change) OVER (PARTITION BY pickup_borough ORDER BY moment) AS under_way
    FROM events
)
SELECT pickup_borough, moment::DATE AS day, max(under_way)::BIGINT AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_time
FROM levels
WHERE change = 1
GROUP BY ALL
