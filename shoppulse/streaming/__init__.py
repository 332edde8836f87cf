"""Structured Streaming jobs that keep the shop's changelogs, served tables and metric rollups current."""
