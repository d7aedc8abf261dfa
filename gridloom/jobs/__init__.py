"""End-to-end jobs that read files or tables, apply operators, and write the results."""
