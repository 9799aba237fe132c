"""Pipeline jobs. Each reads persisted inputs and writes outputs for downstream jobs."""
