SELECT * EXCLUDE (source_month)
         RENAME (VendorID AS vendorid, RatecodeID AS ratecodeid, PULocationID AS pulocationid,
                 DOLocationID AS dolocationid),
    count(*) AS copies, min(source_month) AS first_month
FROM trips_raw
GROUP BY ALL
