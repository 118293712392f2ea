-- Each number of the text delivery as a row, with the value it converts to, if any.
WITH cells AS (
    SELECT record_id, lower(name) AS column_name, text,
        TRY_CAST(regexp_extract(text,
            '(?i)^[[:space:]]*([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity))'
            || '[[:space:]]*$', 1) AS DOUBLE) AS number
    FROM (SELECT * EXCLUDE (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
                            store_and_fwd_flag) FROM trips_text)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (record_id))))
)
SELECT record_id, column_name, text, number,
    CASE WHEN column_name IN ('passenger_count', 'ratecodeid', 'pulocationid', 'dolocationid',
                              'payment_type')
         THEN TRY_CAST(round(number) AS INT)
         ELSE number END AS value
FROM cells
