SELECT pickup_date AS day, count(*) AS mart_trips, sum(total_amount) AS mart_revenue,
    count(*) FILTER (pu_borough IS NULL) AS no_zone_trips,
    count(*) FILTER (pu_borough IS NOT NULL AND NOT shown) AS other_payment_trips,
    count(*) FILTER (shown) AS dashboard_trips,
    coalesce(sum(total_amount) FILTER (shown), 0) AS dashboard_revenue
FROM (SELECT *, (pu_borough IS NOT NULL AND payment_type BETWEEN 1 AND 6) IS TRUE AS shown
      FROM ${fct_trips})
WHERE pickup_date >= DATE '2023-01-01'
GROUP BY pickup_date
