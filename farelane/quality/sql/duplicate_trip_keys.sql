SELECT surrogate_key, count(*) AS copies, count(DISTINCT total_amount) AS distinct_totals,
    min(total_amount) AS kept_total, max(total_amount) AS highest_total,
    count(DISTINCT source_month) AS deliveries
FROM ${valid_records}
GROUP BY surrogate_key
HAVING count(*) > 1
