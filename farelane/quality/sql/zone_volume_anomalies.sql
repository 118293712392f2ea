WITH counts AS MATERIALIZED (
    SELECT pu_location_id AS id, pickup_date AS day, count(*) AS n
    FROM ${measured_trips} GROUP BY ALL
),
judged AS (
    SELECT a.id, a.day + 7 AS day, coalesce(today.n, 0) AS trips, a.n + b.n + c.n + d.n AS history
    FROM counts AS a
    JOIN counts AS b ON b.id = a.id AND b.day = a.day - 7
    JOIN counts AS c ON c.id = a.id AND c.day = a.day - 14
    JOIN counts AS d ON d.id = a.id AND d.day = a.day - 21
    LEFT JOIN counts AS today ON today.id = a.id AND today.day = a.day + 7
)
SELECT id AS pu_location_id, day, trips, history / 4 AS baseline,
    if(4 * trips > history, 'spike', 'drop') AS direction
FROM judged
WHERE day <= (SELECT max(day) FROM counts) AND 5 * abs(4 * trips - history) > history
