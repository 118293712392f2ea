-- Every raw record with the cleaning rules it breaks; empty text if it is valid.
SELECT *, concat_ws(',',
    CASE WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup_time' END,
    CASE WHEN tpep_dropoff_datetime IS NULL THEN 'no_dropoff_time' END,
    CASE WHEN (fare_amount > 0) IS NOT TRUE THEN 'bad_fare' END,
    CASE WHEN (total_amount > 0) IS NOT TRUE THEN 'bad_total' END,
    CASE WHEN (trip_distance > 0) IS NOT TRUE THEN 'bad_distance' END,
    CASE WHEN (TRY(passenger_count::INT) > 0) IS NOT TRUE THEN 'bad_passengers' END,
    CASE WHEN (PULocationID BETWEEN 1 AND 263) IS NOT TRUE THEN 'bad_pickup_location' END,
    CASE WHEN (DOLocationID BETWEEN 1 AND 263) IS NOT TRUE THEN 'bad_dropoff_location' END
) AS reasons
FROM trips_raw
