"""Data sources and sinks: the paginated API, the landing area and stored tables."""
