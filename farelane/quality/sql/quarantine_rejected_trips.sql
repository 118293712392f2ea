SELECT * RENAME (VendorID AS vendorid, RatecodeID AS ratecodeid, PULocationID AS pulocationid,
                 DOLocationID AS dolocationid)
FROM ${judged_records}
WHERE reasons <> ''
