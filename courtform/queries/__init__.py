"""Entry points that take a SparkSession and a directory of input tables, and return a DataFrame.

Queries that run a job use a temporary store and return the job's output, so the inputs are never
modified. To persist the results, call the job in `courtform.jobs` with your own store.
"""
