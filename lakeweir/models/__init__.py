"""Models represented as tables, fitted with aggregations and applied with joins."""
