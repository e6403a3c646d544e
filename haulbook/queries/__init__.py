"""Entry points for every job and report, each taking a Spark session and a folder of Parquet tables.

The input folder, which may be a warehouse, is never modified. Jobs that write run in a new scratch warehouse under
`spark.checkpoint.dir`, where their side outputs, such as quarantine tables and logs, can be inspected afterwards.
"""
