SELECT model, column_name, test, value, occurrences FROM ${tested_values} WHERE failures > 0
