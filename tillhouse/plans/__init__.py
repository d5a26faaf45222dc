"""Job entry points: each applies library transformations to a data directory and returns the result.

Every public function in the job modules takes ``(spark, data_dir)`` followed by optional parameters. Jobs
that persist tables write to ``output_dir``, or to a new directory under ``spark.checkpoint.dir`` if none is
given. Each job module has a matching ``_sql`` module with reference queries in DuckDB SQL, written for
clarity rather than scale; the tests compare job output against these queries.
"""
