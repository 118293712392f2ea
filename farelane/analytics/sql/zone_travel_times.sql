WITH RECURSIVE links AS MATERIALIZED (
    SELECT pu_location_id AS source, do_location_id AS target, median(trip_duration_sec) AS seconds
    FROM ${measured_trips}
    WHERE pu_location_id <> do_location_id AND trip_duration_sec BETWEEN 60 AND 10800
    GROUP BY ALL
    HAVING count(*) >= 3
),
paths (source, target, seconds) USING KEY (source, target) AS (
    SELECT * FROM links
    UNION ALL
    SELECT paths.source, links.target, min(paths.seconds + links.seconds)
    FROM paths
    JOIN links ON links.source = paths.target AND links.target <> paths.source
    LEFT JOIN recurring.paths AS known
        ON known.source = paths.source AND known.target = links.target
    WHERE known.seconds IS NULL OR paths.seconds + links.seconds < known.seconds
    GROUP BY paths.source, links.target
)
SELECT source AS from_location_id, target AS to_location_id, paths.seconds AS best_seconds,
    links.seconds AS direct_seconds
FROM paths
LEFT JOIN links USING (source, target)
