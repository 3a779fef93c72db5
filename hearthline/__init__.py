"""Housing-market analytics on Apache Spark: from listing feeds and extracts to market reports."""

__version__ = "0.1.0"
