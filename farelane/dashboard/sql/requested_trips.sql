-- Each logged request with every trip that it selects.
WITH requests AS (
    SELECT *, (SELECT list(code) FROM ${payment_methods}
               WHERE list_contains(payment_methods, method)) AS codes
    FROM dashboard_requests
)
SELECT request_id, pickup_zone, pickup_borough, pickup_hour, payment_type,
    passenger_count, trip_distance, total_amount
FROM requests
JOIN ${zoned_trips} ON pickup_date BETWEEN coalesce(start_date, DATE '2023-01-01')
                                       AND coalesce(end_date, 'infinity'::DATE)
WHERE (coalesce(len(boroughs), 0) = 0 OR list_contains(boroughs, pickup_borough))
    AND (codes IS NULL OR list_contains(codes, payment_type))
