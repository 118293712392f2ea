SELECT source_month, pickup_month,
    CASE WHEN pickup_month = 'none' THEN 'undated'
         WHEN pickup_month = source_month THEN 'on_time'
         WHEN pickup_month < source_month THEN 'late'
         ELSE 'early' END AS timing,
    count(*) AS row_count, min(tpep_pickup_datetime) AS first_pickup,
    max(tpep_pickup_datetime) AS last_pickup
FROM (SELECT *, coalesce(strftime(tpep_pickup_datetime, '%Y-%m'), 'none') AS pickup_month
      FROM trips_raw)
GROUP BY source_month, pickup_month
