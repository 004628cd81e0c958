"""Time-series operators that are robust to key skew."""
