"""Resampling, summary statistics, baselines and change point detection for numeric signals."""
