WITH all_records AS MATERIALIZED ${union_drifted_files},
remaining AS MATERIALIZED (SELECT * FROM all_records WHERE source_month <> '2023-03'),
before AS (WITH trips_raw AS (SELECT * FROM all_records) SELECT * FROM ${fct_trips}),
after AS (WITH trips_raw AS (SELECT * FROM remaining) SELECT * FROM ${fct_trips}),
days AS (WITH trips_raw AS (SELECT * FROM remaining) SELECT * FROM ${agg_daily_stats})
SELECT before.surrogate_key, before.pickup_date,
    CASE WHEN after.surrogate_key IS NULL THEN 'removed'
         WHEN before IS DISTINCT FROM after THEN 'replaced' ELSE 'kept' END AS action,
    after.payment_type, after.fare_amount, after.total_amount,
    days.trips AS day_trips, days.revenue AS day_revenue, days.avg_trips_7d_ma AS day_trips_7d_ma
FROM before
LEFT JOIN after ON after.surrogate_key = before.surrogate_key
LEFT JOIN days ON days.day = before.pickup_date
