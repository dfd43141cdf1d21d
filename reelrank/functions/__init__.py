"""Column functions: titles, UTC date parts, genre lists."""
