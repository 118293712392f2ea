SELECT request_id, pickup_zone, sum(total_amount) AS total_revenue,
    row_number() OVER (
        PARTITION BY request_id ORDER BY round(sum(total_amount), 2) DESC, pickup_zone
    )::INT AS position
FROM ${requested_trips}
GROUP BY request_id, pickup_zone
QUALIFY position <= 10
