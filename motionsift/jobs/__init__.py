"""End-to-end jobs that read inputs, apply operators and write tables or models."""
