"""Column expressions for object keys, tags, JSON text, UTC timestamps and record values."""
