"""End-to-end jobs run by the CLI. Each reads from input paths and writes or prints its output."""
