"""DataFrame-to-DataFrame operators for cleaning, profiling, repair, features and scoring."""
