"""Materialized tables that are updated incrementally, without rescanning the raw history."""
