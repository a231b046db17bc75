"""Operators: page decoding and ranking, filters, aggregates, ordering and size checks."""
