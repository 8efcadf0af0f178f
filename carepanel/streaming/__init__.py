"""Incremental and streaming jobs: running appointment counts, cut-based
upserts and the current directory table."""
