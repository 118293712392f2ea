WITH cells AS (
    SELECT source_month, lower(name) AS column_name, value,
        if(isfinite(value), value, NULL) AS finite
    FROM (SELECT source_month, COLUMNS(* EXCLUDE (tpep_pickup_datetime, tpep_dropoff_datetime,
                                                  store_and_fwd_flag, source_month))::DOUBLE
          FROM trips_raw)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (source_month))))
)
SELECT source_month, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(value) - count(finite) AS nonfinite_count, count(*) FILTER (finite = 0) AS zero_count,
    count(*) FILTER (finite < 0) AS negative_count, count(DISTINCT finite) AS distinct_count,
    min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value
FROM cells
GROUP BY source_month, column_name
