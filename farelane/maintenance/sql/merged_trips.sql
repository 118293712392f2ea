-- The trips after the next delivery has been merged, with what happened to each.
WITH known AS MATERIALIZED ${measured_trips},
delivered AS MATERIALIZED (
    WITH trips_raw AS (SELECT *, 'next' AS source_month FROM trips_delta)
    SELECT * FROM ${measured_trips}
),
changes AS (
    SELECT delivered.*, if(known.surrogate_key IS NULL, 'inserted', 'updated') AS action
    FROM delivered
    LEFT JOIN known ON known.surrogate_key = delivered.surrogate_key
    WHERE known.surrogate_key IS NULL OR delivered.total_amount < known.total_amount
)
SELECT *, 'kept' AS action FROM known ANTI JOIN changes USING (surrogate_key)
UNION ALL BY NAME
SELECT * FROM changes
