"""The jobs: each public function of ``(spark, tables_dir)`` reads the
extracts in ``tables_dir`` and returns its result as a DataFrame."""
