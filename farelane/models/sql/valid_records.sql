-- The valid records, typed and keyed, repeats included.
SELECT
    md5(concat(VendorID, '|', tpep_pickup_datetime, '|', tpep_dropoff_datetime, '|',
               PULocationID, '|', DOLocationID, '|', trip_distance)) AS surrogate_key,
    VendorID AS vendorid,
    TRY(RatecodeID::INT) AS rate_code_id,
    PULocationID::INT AS pu_location_id,
    DOLocationID::INT AS do_location_id,
    * EXCLUDE (VendorID, RatecodeID, PULocationID, DOLocationID, reasons)
      REPLACE (passenger_count::INT AS passenger_count, TRY(payment_type::INT) AS payment_type)
FROM ${judged_records}
WHERE reasons = ''
