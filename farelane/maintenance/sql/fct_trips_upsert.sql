SELECT surrogate_key, pickup_date, borough AS pu_borough, passenger_count, payment_type,
    fare_amount, tip_amount, total_amount, action
FROM ${merged_trips}
LEFT JOIN ${stg_zones} ON location_id = pu_location_id
