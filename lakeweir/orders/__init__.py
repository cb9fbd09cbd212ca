"""Loads and reports for an order system's change feed.

Each public function in the query modules takes a SparkSession and the directory containing the
feed's tables (see :mod:`.feed`) and returns a DataFrame. Functions that write data use a new
directory under ``spark.checkpoint.dir``. Each module has a companion ``*_sql.py`` with equivalent
DuckDB queries.
"""
