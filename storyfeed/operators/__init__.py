"""DataFrame operators: routing, parsing, filtering, items, store, feeds and reports."""
