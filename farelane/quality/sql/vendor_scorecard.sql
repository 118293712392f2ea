WITH delivered AS (
    SELECT source_month, VendorID AS vendorid, count(*) AS records,
        count(*) FILTER (reasons <> '') AS rejected_records
    FROM ${judged_records}
    GROUP BY ALL
),
trips AS (
    SELECT DISTINCT source_month, vendorid, surrogate_key,
        tpep_pickup_datetime < TRY_CAST(source_month || '-01' AS DATE) AS is_late
    FROM ${valid_records}
),
judged AS (
    SELECT source_month, vendorid, count(*) AS trips, count(*) FILTER (is_late) AS late_trips,
        count(problem) AS implausible_trips,
        count(*) FILTER (is_late IS NOT TRUE AND problem IS NULL) AS sound_trips
    FROM trips
    LEFT JOIN ${implausible_trips} USING (surrogate_key)
    GROUP BY ALL
)
SELECT delivered.*, records - rejected_records - coalesce(trips, 0) AS repeated_records,
    coalesce(trips, 0) AS trips, coalesce(late_trips, 0) AS late_trips,
    coalesce(implausible_trips, 0) AS implausible_trips,
    coalesce(sound_trips, 0) / records AS sound_share
FROM delivered
LEFT JOIN judged ON judged.source_month = delivered.source_month
    AND judged.vendorid IS NOT DISTINCT FROM delivered.vendorid
