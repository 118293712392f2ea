-- After 200 steps less than 0.85 ^ 200 of the starting error is left.
WITH RECURSIVE routes AS MATERIALIZED (
    SELECT pu_location_id AS source, do_location_id AS target, count(*) AS trips
    FROM ${stg_trips} GROUP BY ALL
),
nodes AS MATERIALIZED (
    SELECT location_id, sum(pickups)::BIGINT AS pickups, sum(dropoffs)::BIGINT AS dropoffs
    FROM (SELECT source AS location_id, trips AS pickups, 0 AS dropoffs FROM routes
          UNION ALL SELECT target, 0, trips FROM routes)
    GROUP BY location_id
),
walks AS (
    SELECT 0 AS steps, location_id, 1::DOUBLE AS visits FROM nodes
    UNION ALL
    SELECT steps + 1, target, sum(visits * 0.85 * trips / pickups)
    FROM walks
    JOIN nodes USING (location_id)
    JOIN routes ON source = location_id
    WHERE steps < 200
    GROUP BY steps, target
)
SELECT location_id, pickups, dropoffs, sum(visits) / sum(sum(visits)) OVER () AS score
FROM walks
JOIN nodes USING (location_id)
GROUP BY location_id, pickups, dropoffs
