"""Jobs that read a folder of tables and run one operator or a chain of stages.

Every job takes `(spark, folder)` and returns a DataFrame, so it can be scheduled on its own.
"""
