-- Result log lines that are JSON objects, typed.
{{parking_results}}
