WITH ranked AS MATERIALIZED (
    SELECT month, pu_location_id, sum(total_amount) AS revenue,
        rank() OVER (PARTITION BY month ORDER BY round(sum(total_amount), 2) DESC)::INT AS place
    FROM (SELECT *, date_trunc('month', pickup_date) AS month FROM ${measured_trips})
    GROUP BY month, pu_location_id
)
SELECT strftime(now.month, '%Y-%m') AS pickup_month, now.pu_location_id, now.revenue,
    now.place AS revenue_rank, before.place AS previous_rank,
    now.revenue / before.revenue AS revenue_ratio
FROM ranked AS now
LEFT JOIN ranked AS before
    ON before.pu_location_id = now.pu_location_id AND before.month = now.month - INTERVAL 1 MONTH
