SELECT pickup_date AS day, count(*) AS trips, sum(total_amount) AS revenue,
    avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip,
    avg(count(*)) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) AS avg_trips_7d_ma,
    if(count(DISTINCT action) = 1, min(action), 'updated') AS action
FROM ${merged_trips}
GROUP BY pickup_date
