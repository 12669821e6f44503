"""Generic operators that take and return DataFrames, for use with ``DataFrame.transform``."""
