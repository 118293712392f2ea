WITH days AS MATERIALIZED ${agg_daily_stats}
SELECT today.day, today.trips, yesterday.trips AS previous_trips,
    abs(today.trips - yesterday.trips) / yesterday.trips AS relative_change,
    CASE WHEN yesterday.trips IS NULL THEN 'incomplete'
         WHEN 5 * abs(today.trips - yesterday.trips) > yesterday.trips THEN 'anomaly'
         ELSE 'ok' END AS status
FROM days AS today
LEFT JOIN days AS yesterday ON yesterday.day = today.day - 1
