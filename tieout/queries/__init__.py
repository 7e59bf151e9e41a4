"""Built-in queries. Each takes a SparkSession and the tables folder, and returns a DataFrame.

Queries that write files or maintain a table use a new scratch folder. To customize the location,
dates or thresholds, call the underlying plan or operator directly.
"""
