"""Read-only data quality and reconciliation checks for landed pages and warehouse tables."""
