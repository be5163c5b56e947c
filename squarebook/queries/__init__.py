"""Reports and jobs, each exposed as a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Functions that write tables also take ``out_dir``, which
defaults to a new folder under ``spark.checkpoint.dir``. The ``sql`` folder contains reference SQL for most queries.
"""
