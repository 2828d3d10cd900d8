"""DataFrame-to-DataFrame jobs: flattening, cleaning, histories, merges, reports, segments."""
