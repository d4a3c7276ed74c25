"""Continuous versions of the ingestion, statistics, parsing, retrieval and ranking jobs."""
