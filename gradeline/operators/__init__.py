"""DataFrame-in, DataFrame-out operators of the grading work."""
