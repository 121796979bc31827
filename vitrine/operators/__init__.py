"""DataFrame operators: keyed merges, numbering, constraint reports, histograms, distinct counts."""
