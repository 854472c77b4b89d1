"""Jobs composed from the operators, and the ``(spark, tables_dir)`` entry points."""
