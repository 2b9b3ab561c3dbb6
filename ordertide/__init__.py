"""Order analytics on Spark: ingest message topics into lake tables and build sales reports."""

__version__ = "0.1.0"
