WITH all_records AS MATERIALIZED ${union_drifted_files},
before AS MATERIALIZED ${measured_trips},
after AS (WITH trips_raw AS (SELECT * FROM all_records) SELECT * FROM ${measured_trips})
SELECT surrogate_key, pickup_date,
    CASE WHEN before.total_amount IS NULL THEN 'added'
         WHEN after.total_amount IS NULL THEN 'removed' ELSE 'amended' END AS change,
    -- With the same lookup, every other column follows from the trip's identity.
    CASE WHEN change = 'amended' THEN concat_ws(',',
        if(before.passenger_count IS DISTINCT FROM after.passenger_count, 'passenger_count', NULL),
        if(before.rate_code_id IS DISTINCT FROM after.rate_code_id, 'rate_code_id', NULL),
        if(before.payment_type IS DISTINCT FROM after.payment_type, 'payment_type', NULL),
        if(before.fare_amount IS DISTINCT FROM after.fare_amount, 'fare_amount', NULL),
        if(before.tip_amount IS DISTINCT FROM after.tip_amount, 'tip_amount', NULL),
        if(before.total_amount IS DISTINCT FROM after.total_amount, 'total_amount', NULL)
    ) END AS changed_columns,
    before.total_amount AS total_before, after.total_amount AS total_after
FROM before
FULL JOIN after USING (surrogate_key, pickup_date)
WHERE changed_columns IS DISTINCT FROM ''
