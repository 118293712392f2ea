SELECT grouping(pickup_date, pickup_borough, payment_type)::INT AS subtotal_level,
    pickup_date, pickup_borough, payment_type, count(*) AS trips,
    sum(passenger_count)::BIGINT AS passengers, sum(trip_distance) AS miles,
    sum(total_amount) AS revenue
FROM ${zoned_trips}
GROUP BY CUBE (pickup_date, pickup_borough, payment_type)
HAVING count(*) > 0
