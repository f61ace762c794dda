"""DataFrame operators: joins, reports, windows, rankings, checks, sketches."""
