"""Price histories, technical indicators, cycle phases and comparisons between a market's assets."""
