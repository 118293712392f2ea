SELECT coalesce(['Credit Card', 'Cash', 'No Charge', 'Dispute'][payment_type], 'Other')
        AS payment_method,
    count(*) AS total_trips, count(*) / sum(count(*)) OVER () AS share
FROM ${default_selection}
GROUP BY payment_method
