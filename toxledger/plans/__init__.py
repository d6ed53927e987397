"""Ready-to-run jobs. Each takes a SparkSession and a raw data directory and returns a DataFrame.

Jobs that write output also take ``work_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory has DuckDB SQL equivalents for the exact results.
"""
