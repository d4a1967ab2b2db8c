"""Household electricity meter monitoring on Spark.

Decode and validate reading messages and meter files, keep per-household
running voltage statistics on tables and streams, publish one result per
reading, and answer lookups from the live state. See the README for the
modules and jobs.
"""
