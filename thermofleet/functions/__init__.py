"""Column expressions for strings, timestamps, alarms and geographic coordinates."""
