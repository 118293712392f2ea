SELECT DISTINCT ON (surrogate_key) * EXCLUDE (source_month)
FROM ${valid_records}
ORDER BY total_amount, passenger_count, rate_code_id, store_and_fwd_flag, payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    congestion_surcharge, airport_fee
