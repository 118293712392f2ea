SELECT pu_borough, do_borough, count(*) AS trips, sum(total_amount) AS revenue,
    avg(trip_duration_sec) FILTER (trip_duration_sec > 0) AS avg_duration_sec,
    count(*) / sum(count(*)) OVER (PARTITION BY pu_borough) AS share_of_origin
FROM ${fct_trips}
GROUP BY pu_borough, do_borough
