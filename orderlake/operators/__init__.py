"""Generic distributed operators, independent of the order line schema. Each stays parallel under key skew."""
