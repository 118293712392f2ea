-- February's cash and disputed trips out of Brooklyn and Queens.
SELECT * FROM ${zoned_trips}
WHERE pickup_date BETWEEN DATE '2023-02-01' AND DATE '2023-02-28'
    AND pickup_borough IN ('Brooklyn', 'Queens') AND payment_type IN (2, 4)
