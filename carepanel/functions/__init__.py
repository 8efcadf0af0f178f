"""Column expressions: periods, null-aware arithmetic and text helpers."""
