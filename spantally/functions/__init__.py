"""Column expressions: trace decoding, JSON text rendering and feed text formats."""
