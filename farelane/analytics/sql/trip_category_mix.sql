SELECT pickup_month, trip_category, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS share,
    sum(total_amount) AS revenue, avg(fare_amount) AS avg_fare,
    sum(tip_amount) FILTER (tipped) / sum(fare_amount) FILTER (tipped) AS card_tip_rate
FROM (SELECT *, strftime(pickup_date, '%Y-%m') AS pickup_month,
          payment_type = 1 AND tip_amount IS NOT NULL AS tipped
      FROM ${measured_trips})
GROUP BY pickup_month, trip_category
