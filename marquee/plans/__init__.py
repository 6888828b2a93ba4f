"""Warehouse jobs: dimensions, fact, star build, reports and enrichment."""
