SELECT surrogate_key, tpep_pickup_datetime, pickup_zone, payment_type, total_amount
FROM ${february_selection}
