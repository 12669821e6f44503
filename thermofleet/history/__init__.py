"""Cleaned device histories and the device view derived from them."""
