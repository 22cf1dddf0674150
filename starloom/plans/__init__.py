"""Jobs built from the operators: ingestion, the sales star and reports."""
