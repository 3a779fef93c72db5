"""Data quality reports for feed pages, extract files and history tables."""
