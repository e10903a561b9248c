"""DataFrame-to-DataFrame operators: cleaning, profiling, text, features, evaluation."""
