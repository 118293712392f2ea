-- The trips that the dashboard shows before anyone touches its filter.
SELECT * FROM ${zoned_trips}
WHERE pickup_date >= DATE '2023-01-01' AND payment_type BETWEEN 1 AND 6
