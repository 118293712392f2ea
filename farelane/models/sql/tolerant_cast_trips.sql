SELECT
    ratecodeid::INT AS rate_code_id,
    pulocationid::INT AS pu_location_id,
    dolocationid::INT AS do_location_id,
    * EXCLUDE (ratecodeid, pulocationid, dolocationid)
      REPLACE (passenger_count::INT AS passenger_count, payment_type::INT AS payment_type)
FROM (SELECT * EXCLUDE (text, number) FROM ${text_numbers})
PIVOT (max(value) FOR column_name IN (
    'passenger_count', 'trip_distance', 'ratecodeid', 'pulocationid', 'dolocationid',
    'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
    'improvement_surcharge', 'total_amount', 'congestion_surcharge', 'airport_fee'))
