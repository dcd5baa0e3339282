"""Generic DataFrame operators, independent of the case and tweet schemas."""
