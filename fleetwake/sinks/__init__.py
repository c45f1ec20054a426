"""Output sinks: tables and keyed stores with idempotent writes."""
