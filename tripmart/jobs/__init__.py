"""Jobs: each takes a SparkSession and the folder holding the input tables.

The input folder holds one Parquet table per name (``trip_records.parquet``
for staged trips, ``prior_*.parquet`` for the star of an earlier load). Jobs
that write do so in a new warehouse under the session's shared folder
(``spark.checkpoint.dir``) and return what the job produced.
"""
