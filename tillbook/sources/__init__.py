"""Storage layer: sheet schemas, stored tables, publishing and CSV import/export."""
