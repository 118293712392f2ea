WITH offers (turn, delivery, rows_offered, passengers, refused) AS (
    SELECT 1, 'trips_delta', count(*), sum(passenger_count), false FROM trips_delta
    UNION ALL
    SELECT 2, 'trips_raw', count(*), sum(TRY(passenger_count::BIGINT)),
        count(passenger_count) > count(TRY(passenger_count::BIGINT))
        OR count(RatecodeID) > count(TRY(RatecodeID::BIGINT))
        OR count(payment_type) > count(TRY(payment_type::INT))
    FROM trips_raw
    UNION ALL
    SELECT 3, 'trips_text', count(DISTINCT record_id),
        sum(stored) FILTER (column_name = 'passenger_count'), count(text) > count(stored)
    FROM (
        SELECT *, CASE WHEN column_name IN ('passenger_count', 'ratecodeid', 'pulocationid',
                                            'dolocationid')
                       THEN TRY_CAST(round(number) AS BIGINT) ELSE value END AS stored
        FROM ${text_numbers}
    )
)
SELECT delivery, if(refused, 'refused', 'loaded') AS status, rows_offered,
    if(refused, 0, rows_offered) AS rows_loaded,
    if(refused, NULL, passengers)::BIGINT AS passenger_sum,
    sum(rows_loaded) OVER (ORDER BY turn)::BIGINT AS table_rows
FROM offers
