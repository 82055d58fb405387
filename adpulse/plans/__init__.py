"""End-to-end jobs: each reads the stored tables from a folder and composes
operators into one result DataFrame. Functions take ``(spark, tables_dir)``."""
