"""Lightweight models, fitted with aggregations, that recover rows the filter and charts exclude."""
