"""Data sources and sinks: CSV dumps, the trade lake, topics, candle indexes and keyed tables."""
