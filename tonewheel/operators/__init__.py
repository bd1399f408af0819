"""DataFrame operators for profiling, text preparation, features, sampling and evaluation."""
