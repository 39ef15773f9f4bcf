"""DataFrame-in / DataFrame-out operators: typing, profiles, histograms, rows, merges, keys."""
