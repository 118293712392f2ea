SELECT model, column_name, test, failures, failures = 0 AS passed FROM ${model_test_results}
