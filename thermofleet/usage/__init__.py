"""Heater usage analytics: energy, run hours, cycles, modes and settings."""
