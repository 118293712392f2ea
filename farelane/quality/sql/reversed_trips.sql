SELECT surrogate_key, trip.total_amount, count(*) AS reversal_rows,
    max(-reversal.total_amount) AS largest_refund,
    largest_refund >= trip.total_amount - 0.005 AS fully_refunded
FROM ${stg_trips} AS trip
JOIN trips_raw AS reversal USING (tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance)
WHERE reversal.total_amount < 0 AND reversal.VendorID IS NOT DISTINCT FROM trip.vendorid
    AND PULocationID = pu_location_id AND DOLocationID = do_location_id
GROUP BY surrogate_key, trip.total_amount
