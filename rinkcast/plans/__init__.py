"""End-to-end jobs. Each public function takes ``(spark, tables_dir)`` and
returns a DataFrame over the tables in ``tables_dir``."""
