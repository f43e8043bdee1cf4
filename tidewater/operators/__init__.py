"""DataFrame-to-DataFrame operators: ingest, publish, windows, reports, serving, generation."""
