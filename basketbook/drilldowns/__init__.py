"""Drill-down queries for investigating anomalies in dashboard metrics."""
