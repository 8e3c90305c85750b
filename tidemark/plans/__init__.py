"""Reports and jobs: each a DataFrame function plus a ``*_from_tables(spark, tables_dir)`` entry point."""
