-- The staged trips with the measures that follow from their own columns.
SELECT *,
    tpep_pickup_datetime::DATE AS pickup_date,
    hour(tpep_pickup_datetime)::INT AS pickup_hour,
    (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS trip_duration_sec,
    if(trip_duration_sec = 0, trip_distance * 'inf'::DOUBLE,
       trip_distance / (trip_duration_sec / 3600)) AS trip_speed_mph,
    if(trip_distance < 1, 'Short Trip', if(trip_distance >= 10, 'Long Trip', 'Medium Trip'))
        AS trip_category
FROM ${stg_trips}
