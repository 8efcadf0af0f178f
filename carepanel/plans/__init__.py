"""Dataset jobs. Each query function takes ``(spark, data_dir)`` and returns a
lazily planned DataFrame built from the stored tables under ``data_dir``."""
