SELECT surrogate_key, pu_zone, do_zone, pu_borough, do_borough, trip_duration_sec, trip_speed_mph,
    pickup_date, pickup_hour, trip_category
FROM ${fct_trips}
