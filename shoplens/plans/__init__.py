"""End-to-end batch jobs, each a function of ``(spark, base_dir)`` returning a DataFrame."""
