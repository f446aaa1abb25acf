"""Predefined jobs over a data directory that holds the shop's tables as ``NAME.parquet``.

Every public function in the query modules takes ``(spark, data_dir)`` and returns a DataFrame. Jobs
write any output to a temporary directory that lasts as long as the application; to keep the output, call
the underlying job in ``starsift.plans`` or ``starsift.streaming`` with your own output path.

The ``*_sql`` modules contain reference implementations in DuckDB SQL, independent of the Spark code. The
tests compare the two.
"""
