WITH records AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS seconds
    FROM ${valid_records}
),
banded AS (
    SELECT source_month, vendorid, rate_code_id, payment_type, pu_location_id,
        hour(tpep_pickup_datetime) AS pickup_hour,
        len([e FOR e IN [2, 3, 4, 5, 7] IF passenger_count >= e]) AS passenger_count,
        len([e FOR e IN [0.5, 1, 1.5, 2, 3, 5, 10, 20] IF trip_distance >= e]) AS trip_distance,
        len([e FOR e IN [60, 300, 600, 900, 1200, 1800, 3600, 10800] IF seconds >= e])
            AS trip_duration_sec,
        len([e FOR e IN [5, 7.5, 10, 15, 20, 30, 50, 100] IF fare_amount >= e]) AS fare_amount
    FROM records
),
cells AS (
    FROM banded UNPIVOT INCLUDE NULLS (band FOR column_name IN (COLUMNS(* EXCLUDE source_month)))
),
pairs AS (
    SELECT source_month, lag(source_month) OVER (ORDER BY source_month) AS previous_month
    FROM (SELECT DISTINCT source_month FROM records)
    QUALIFY previous_month IS NOT NULL
),
counts AS (
    SELECT pairs.source_month, previous_month, column_name,
        count(*) FILTER (cells.source_month = pairs.source_month) + 0.5::DOUBLE AS n_now,
        count(*) FILTER (cells.source_month = previous_month) + 0.5::DOUBLE AS n_before
    FROM pairs
    JOIN cells ON cells.source_month IN (pairs.source_month, previous_month)
    GROUP BY pairs.source_month, previous_month, column_name, band
),
shares AS (
    SELECT *, n_now / sum(n_now) OVER compared AS p, n_before / sum(n_before) OVER compared AS q
    FROM counts
    WINDOW compared AS (PARTITION BY source_month, column_name)
)
SELECT source_month, previous_month, column_name,
    greatest(0, sum((p - q) * ln(p / q)) - (count(*) - 1) * (1 / sum(n_now) + 1 / sum(n_before)))
        AS stability_index,
    if(stability_index >= 0.25, 'changed', if(stability_index >= 0.1, 'shifted', 'stable')) AS status
FROM shares
GROUP BY source_month, previous_month, column_name
