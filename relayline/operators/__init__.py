"""Table-to-table operators: column shaping, auditing, change application,
windowed counts and approximate summaries."""
