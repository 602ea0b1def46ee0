"""Named end-to-end jobs over the domain tables.

Each job is a function ``job(spark, data_dir, ...) -> DataFrame`` that reads
the tables it needs from ``data_dir`` and returns its result lazily. Where an
exact answer can be stated in SQL, the module also holds that SQL as a
constant (``*_SQL``) over views named like the tables; the tests run it in
DuckDB and compare.
"""
