WITH versions AS (SELECT * FROM ${usable_revisions} UNION ALL BY NAME SELECT * FROM ${stg_zones}),
latest AS (
    SELECT DISTINCT ON (location_id) location_id, borough, zone, service_zone
    FROM versions
    ORDER BY effective_date DESC NULLS LAST, revision_id DESC
)
SELECT latest.*, latest.borough || ' - ' || latest.zone AS borough_zone_name,
    CASE WHEN old.location_id IS NULL THEN 'inserted'
         WHEN [old.borough, old.zone, old.service_zone] IS DISTINCT FROM
              [latest.borough, latest.zone, latest.service_zone] THEN 'updated'
         ELSE 'kept' END AS action
FROM latest
LEFT JOIN ${stg_zones} AS old ON old.location_id = latest.location_id
