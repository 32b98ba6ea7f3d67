"""General-purpose distributed operators that are robust to data skew."""
