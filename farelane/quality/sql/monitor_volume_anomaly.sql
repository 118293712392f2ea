SELECT *, day - 1 AS previous_day
FROM (SELECT * FROM ${volume_anomaly_history} UNION ALL BY NAME SELECT 'no_data' AS status)
ORDER BY day DESC NULLS LAST
LIMIT 1
