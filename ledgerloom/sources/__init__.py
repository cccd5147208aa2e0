"""Read raw tables and persist results, models and checkpoints to shared storage."""
