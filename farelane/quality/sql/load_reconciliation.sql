WITH fates AS (
    SELECT source_month, total_amount, 'rejected' AS fate FROM ${judged_records} WHERE reasons <> ''
    UNION ALL
    SELECT source_month, total_amount, if(row_number() OVER trip = 1, 'kept', 'duplicate')
    FROM ${valid_records}
    WINDOW trip AS (PARTITION BY surrogate_key ORDER BY total_amount, source_month)
)
SELECT source_month, count(*) AS raw_rows,
    count(*) FILTER (fate = 'rejected') AS rejected_rows,
    count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
    count(*) FILTER (fate = 'kept') AS kept_rows,
    coalesce(sum(total_amount) FILTER (fate = 'kept'), 0) AS kept_revenue
FROM fates
GROUP BY source_month
