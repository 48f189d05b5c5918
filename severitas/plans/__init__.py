"""Named analyses over a folder of tables.

Each public function takes ``(spark, tables_dir)`` and returns a lazy
DataFrame; the folder holds ``accidents``, ``accident_lines``, ``model_scores``,
``model_runs`` and ``level_rules`` as Parquet. Where a result can be stated in
SQL, the module also carries that SQL (DuckDB dialect, tables as views under
their names) as a ``*_SQL`` constant that the tests compare against.
"""
