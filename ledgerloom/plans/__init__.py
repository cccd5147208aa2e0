"""Jobs and reports, one package per domain."""
