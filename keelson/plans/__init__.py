"""Jobs over the landed tables: each takes (spark, tables_dir) and returns its result.

``tables_dir`` holds one ``<table>.parquet`` per landed table. Reference SQL kept beside a
job (``*_SQL``) states the same result over the same tables in plain SQL and is what the
tests compare the Spark plan against.
"""
