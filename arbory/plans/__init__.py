"""Jobs: each function takes a ``SparkSession`` and the folder holding the
input tables (``edge_edits.parquet`` and friends) and returns a DataFrame.
Jobs that publish a table write it under the checkpoint root and return the
written table."""
