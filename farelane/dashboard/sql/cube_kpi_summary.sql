SELECT count(*) AS total_trips, sum(passenger_count)::BIGINT AS total_passengers,
    sum(trip_distance) AS total_distance_miles, sum(total_amount) AS total_revenue,
    avg(total_amount) AS avg_fare
FROM ${february_selection}
