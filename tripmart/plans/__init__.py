"""Warehouse plans: staging, dimensions, facts, loads and reports."""
