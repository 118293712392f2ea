SELECT row_number() OVER (ORDER BY round(sum(total_amount), 2) DESC, pickup_zone)::INT AS position,
    pickup_zone, sum(total_amount) AS total_revenue
FROM ${default_selection}
GROUP BY pickup_zone
QUALIFY position <= 10
