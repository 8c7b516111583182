"""Incremental ingestion of the batched invoice and line feeds."""
