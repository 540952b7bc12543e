"""Layered event tables on Spark: bronze → silver → gold transforms,
materialized views with dependency-ordered refresh, gated and selective
refreshes, refresh on file arrival, and reports over events, refresh logs,
landed files and view definitions."""
