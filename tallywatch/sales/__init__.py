"""Cleaning, audits, revenue summaries, rankings, approximate aggregations and models for order lines."""
