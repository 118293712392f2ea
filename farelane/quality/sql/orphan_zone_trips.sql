SELECT surrogate_key, trip_end, location_id, total_amount,
    if(location_id IN (SELECT LocationID FROM taxi_zone_lookup), 'blank_borough', 'not_in_lookup')
        AS cause
FROM ${stg_trips}
UNPIVOT (location_id FOR trip_end IN (pu_location_id AS pickup, do_location_id AS dropoff))
WHERE location_id NOT IN (SELECT location_id FROM ${stg_zones})
