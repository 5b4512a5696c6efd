"""Reports and audits. Each takes bronze or silver tables and returns a DataFrame."""
