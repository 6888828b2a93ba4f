"""Generic DataFrame operators: keys, lookups, incremental filters, extraction."""
