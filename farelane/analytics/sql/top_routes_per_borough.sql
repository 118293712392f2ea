SELECT pickup_borough, pu_location_id, do_location_id, count(*) AS trips,
    sum(total_amount) AS revenue, median(total_amount) AS median_total,
    row_number() OVER (
        PARTITION BY pickup_borough ORDER BY count(*) DESC, pu_location_id, do_location_id
    )::INT AS position
FROM ${zoned_trips}
GROUP BY pickup_borough, pu_location_id, do_location_id
QUALIFY position <= 10
