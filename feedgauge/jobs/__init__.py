"""Batch jobs that read and validate their inputs, run operators, and write the results.

Inputs are DataFrames, catalog tables or Parquet paths. Every job takes its reference time as an argument and
is safe to rerun after a failure. Each returns its main result, which is read back from storage if the job
persists it.
"""
