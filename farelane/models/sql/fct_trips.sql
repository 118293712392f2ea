SELECT
    trip.* EXCLUDE (store_and_fwd_flag, extra, mta_tax, tolls_amount, improvement_surcharge,
                    congestion_surcharge, airport_fee),
    origin.zone AS pu_zone, origin.borough AS pu_borough,
    destination.zone AS do_zone, destination.borough AS do_borough
FROM ${measured_trips} AS trip
LEFT JOIN ${stg_zones} AS origin ON origin.location_id = pu_location_id
LEFT JOIN ${stg_zones} AS destination ON destination.location_id = do_location_id
