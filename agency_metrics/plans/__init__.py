"""End-to-end jobs; each query takes ``(spark, tables_dir)`` and each job entry point input and output locations."""
