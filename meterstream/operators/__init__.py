"""Operators on readings: statistics, hot households, lookups, tagging and fan-out."""
