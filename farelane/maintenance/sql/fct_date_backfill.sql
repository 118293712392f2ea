WITH all_records AS MATERIALIZED ${union_drifted_files},
before AS MATERIALIZED ${agg_daily_stats},
afresh AS (WITH trips_raw AS (SELECT * FROM all_records) SELECT * FROM ${agg_daily_stats}),
after AS (
    SELECT *, true AS rebuilt FROM afresh WHERE day BETWEEN DATE '2023-03-25' AND DATE '2023-03-31'
    UNION ALL
    SELECT *, false FROM before WHERE day NOT BETWEEN DATE '2023-03-25' AND DATE '2023-03-31'
)
SELECT day AS pickup_date, rebuilt, coalesce(before.trips, 0) AS trips_before, after.trips,
    after.revenue
FROM after
LEFT JOIN before USING (day)
