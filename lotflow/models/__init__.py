"""Estimates learned or derived from historical data, rather than read from the source extracts."""
