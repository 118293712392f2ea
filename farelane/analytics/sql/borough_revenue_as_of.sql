WITH history AS (
    SELECT DISTINCT ON (location_id, effective_date) * FROM ${usable_revisions}
    ORDER BY revision_id DESC
)
SELECT pickup_date AS day, coalesce(history.borough, pu_borough) AS pickup_borough,
    count(*) AS trips, sum(total_amount) AS revenue
FROM ${fct_trips}
ASOF LEFT JOIN history ON location_id = pu_location_id AND pickup_date >= effective_date
GROUP BY ALL
