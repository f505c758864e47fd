"""Reports on request volume, resolution times, status changes and locations."""
