"""Clean a point-of-sale (POS) export and report on items, revenue and customers."""
