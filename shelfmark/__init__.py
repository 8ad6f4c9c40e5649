"""Shelfmark: Spark jobs for word counts, cataloguing, similarity and author networks on a plain-text book archive."""

__version__ = "0.1.0"
