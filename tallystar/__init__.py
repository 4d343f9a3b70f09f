"""A retail sales mart on Spark: profile the extracts, load a star schema, report against forecast."""

__version__ = "0.1.0"
