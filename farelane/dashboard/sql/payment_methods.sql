-- The payment methods and their codes.
SELECT * FROM (VALUES ('Credit Card', 1), ('Cash', 2), ('No Charge', 3), ('Dispute', 4),
                      ('Unknown', 5), ('Voided Trip', 6)) AS methods (method, code)
