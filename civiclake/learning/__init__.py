"""Models trained on historical requests: routing, time to close, overdue risk, volume and zones."""
