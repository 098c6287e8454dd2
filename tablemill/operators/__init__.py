"""Generic DataFrame operators for profiling, data preparation, modelling and pattern mining."""
