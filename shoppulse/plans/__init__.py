"""Ready-to-run jobs over a folder of stored tables, each taking (spark, tables_folder)."""
