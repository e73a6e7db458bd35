"""Read-only reports on deliveries, stored objects and record quality."""
