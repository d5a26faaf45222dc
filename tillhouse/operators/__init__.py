"""Domain-independent distributed algorithms that take and return DataFrames."""
