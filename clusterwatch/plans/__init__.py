"""Batch jobs over the network-traffic tables.

Jobs that take ``(spark, data_dir)`` read the tables in that directory and return their result.
Where a job has a plain SQL equivalent, the query is in the adjacent ``*_sql`` module.
"""
