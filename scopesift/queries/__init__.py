"""Built-in queries over a folder of the standard tables. Each is a function taking (spark, folder).

Queries that run a write job create a new output folder under ``spark.checkpoint.dir`` and return
the data written there. To choose the output location, call the job directly from
``scopesift.plans`` or ``scopesift.streaming``, or use the command line.

Each module has a companion ``<module>_sql`` with DuckDB SQL equivalents of its deterministic
queries, which the tests compare with the Spark results.
"""
