SELECT surrogate_key, vendorid, total_amount,
    list_sum([fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
              congestion_surcharge, airport_fee]) AS charges,
    round(total_amount - charges, 2) AS gap,
    if(abs(gap + coalesce(congestion_surcharge, 0)) <= 0.005, 'congestion_counted_twice', 'other')
        AS cause
FROM ${stg_trips}
WHERE isfinite(gap) AND gap <> 0
