"""Fare-card analytics on Spark: tap ingest, cleaning, metro layers, reports and audits."""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
