"""Column expressions: seeded hashes, strict integer parsing and small exact statistics."""
