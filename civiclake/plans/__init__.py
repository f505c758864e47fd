"""Batch jobs that move data through the warehouse layers."""
