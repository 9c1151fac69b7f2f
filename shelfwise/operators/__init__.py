"""Table-level stages of an enrichment run, each a DataFrame -> DataFrame function."""
