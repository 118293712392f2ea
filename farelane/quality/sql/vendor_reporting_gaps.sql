WITH pickups AS (
    SELECT DISTINCT VendorID AS vendorid, tpep_pickup_datetime AS moment
    FROM trips_raw
    WHERE VendorID IS NOT NULL AND tpep_pickup_datetime >= TIMESTAMP '2023-01-01'
),
stretches AS (
    SELECT vendorid, moment AS gap_start,
        coalesce(lead(moment) OVER vendor, max(moment) OVER ()) AS gap_end,
        lead(moment) OVER vendor IS NULL AS ongoing
    FROM pickups
    WINDOW vendor AS (PARTITION BY vendorid ORDER BY moment)
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM stretches
WHERE gap_end > gap_start + INTERVAL 3 HOUR
