"""Structured Streaming jobs that incrementally update a table as files arrive.

Each job takes ``(spark, source, folder, pace)``. ``source`` is a directory where new Parquet files
land under ``<relation>.parquet``. ``folder`` holds the table and the checkpoint, so a job
restarted with the same directory resumes where it stopped.

Field offices upload months late and no row may be dropped, so there are no watermarks. State therefore
grows with the results, and is stored in RocksDB rather than on the executor heap.
"""
