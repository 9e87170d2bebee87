"""Analytics on directed graphs represented as DataFrames of 64-bit ``src`` and ``dst`` ids."""
