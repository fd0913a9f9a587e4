"""Listening-history analytics on Spark.

Loads landed music-service responses (recent plays, scrobble pages, privacy
exports, artist-info lookups) into de-duplicated append-only tables, flattens
plays into a listening mart, attaches genre tags, and answers time-zone-aware
questions about many listeners' history with ordinary DataFrame plans.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
