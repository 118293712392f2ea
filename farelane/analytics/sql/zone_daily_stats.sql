WITH trips AS MATERIALIZED (
    SELECT pu_location_id, pickup_date AS day, total_amount FROM ${measured_trips}
    WHERE pickup_date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
),
calendar AS (
    SELECT pu_location_id,
        unnest(generate_series(DATE '2023-01-01', DATE '2023-03-31', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT pu_location_id FROM trips)
),
days AS (
    SELECT pu_location_id, day, count(total_amount) AS trips,
        coalesce(sum(total_amount), 0) AS revenue
    FROM calendar
    LEFT JOIN trips USING (pu_location_id, day)
    GROUP BY ALL
)
SELECT *,
    avg(trips) OVER (PARTITION BY pu_location_id ORDER BY day ROWS 6 PRECEDING) AS avg_trips_7d,
    sum(revenue) OVER (PARTITION BY pu_location_id ORDER BY day) AS revenue_to_date
FROM days
