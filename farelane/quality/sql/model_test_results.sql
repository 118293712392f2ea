-- The outcome of each declared test.
SELECT model, column_name, test,
    sum(failures)::BIGINT AS failures, sum(occurrences)::BIGINT AS model_rows
FROM ${tested_values}
GROUP BY model, column_name, test
