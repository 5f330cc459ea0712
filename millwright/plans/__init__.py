"""Jobs of the plant warehouse, one module per subject area.

Each module holds pure ``DataFrame -> DataFrame`` transforms and, for every job,
an entry function ``job(spark, source_dir)`` that reads the source tables from a
folder of Parquet files and returns the job's result.
"""
