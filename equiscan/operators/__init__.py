"""DataFrame-to-DataFrame operators: feed cleaning, derivations, screens and summaries."""
