"""Jobs of the four domains (text, retail, orders, stocks) composed from operators.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the topic
dumps under ``tables_dir`` and returns the job's result.
"""
