"""Named jobs over a folder of tables.

Each job is a function ``job(spark, tables_dir) -> DataFrame``; it reads the
tables it needs from ``tables_dir`` and returns its result lazily (jobs that must
persist something write it under the session's shared checkpoint folder first).
"""
