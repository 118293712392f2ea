SELECT * RENAME (VendorID AS vendorid, RatecodeID AS ratecodeid, PULocationID AS pulocationid,
                 DOLocationID AS dolocationid)
FROM trips_raw
UNION ALL BY NAME
SELECT *, '2023-04' AS source_month FROM trips_delta
