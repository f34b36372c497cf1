"""Incremental batch updates of stored tables and plans from change feeds."""
