"""Generic DataFrame operators; column names are parameters, nothing is golf-specific."""
