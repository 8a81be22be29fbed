"""DataFrame-to-DataFrame operators: profiling, cross-tabulation, filling,
splitting, data checks and evaluation."""
