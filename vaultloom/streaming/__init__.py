"""Load tables from streams. All sinks are idempotent, so reprocessing a micro-batch is safe."""
