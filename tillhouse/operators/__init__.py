"""Domain-agnostic DataFrame operators that keep work distributed under heavy data skew."""
