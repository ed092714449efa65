"""roadstar: road-accident open data from landed CSV files to a profiled silver layer and a gold star.

Subpackages: ``functions`` (text rules as Column expressions), ``sources`` (record tables and
layout-aware CSV scans), ``operators`` (schema-generic keys, lookups, first-in-order, checks,
profiles), ``plans`` (the accident model's jobs and queries) and ``streaming`` (continuous
ingestion and running counts).
"""
