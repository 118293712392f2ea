WITH texts AS (SELECT column_name, text, value, count(*) AS n FROM ${text_numbers} GROUP BY ALL),
number_columns AS (
    SELECT unnest([
        'passenger_count', 'trip_distance', 'ratecodeid', 'pulocationid', 'dolocationid',
        'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
        'improvement_surcharge', 'total_amount', 'congestion_surcharge', 'airport_fee'
    ]) AS column_name
)
SELECT column_name,
    coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS missing_count,
    coalesce(sum(n) FILTER (value IS NOT NULL), 0)::BIGINT AS converted_count,
    coalesce(sum(n) FILTER (text IS NOT NULL AND value IS NULL), 0)::BIGINT AS failed_count,
    first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL AND value IS NULL)
        AS commonest_failure
FROM number_columns
LEFT JOIN texts USING (column_name)
GROUP BY column_name
