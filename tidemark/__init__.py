"""tidemark: Spark jobs for mirroring, loading and reporting on published statistical time series.

The library is organised by what each part does:

- ``sources``    readers for the raw tables, tab-separated files, JSON envelopes and file listings
- ``functions``  column expressions (cleaning, date and path parsing, link extraction, JSON checks)
- ``operators``  reusable DataFrame operators (current-value selection, per-group argmax, sync planning, file I/O)
- ``plans``      the user-facing reports and jobs, each a DataFrame-to-DataFrame function plus a
                 ``*_from_tables(spark, tables_dir)`` entry point that reads the raw Parquet tables
- ``streaming``  Structured Streaming versions of the incremental jobs
- ``sinks``      table, CSV and versioned-table writers
"""

__version__ = "0.1.0"
