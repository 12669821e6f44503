"""Alarm counts, event detection and fleet-wide comparisons."""
