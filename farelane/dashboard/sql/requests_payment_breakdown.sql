SELECT request_id,
    if(payment_type IN (1, 2, 3, 4), ['Credit Card', 'Cash', 'No Charge', 'Dispute'][payment_type],
       'Other') AS payment_method,
    count(*) AS total_trips, count(*) / sum(count(*)) OVER (PARTITION BY request_id) AS share
FROM ${requested_trips}
GROUP BY request_id, payment_method
