"""Domain-agnostic DataFrame operators, parameterised by keys, windows and columns."""
