"""Column expressions: periods, codes and measures."""
