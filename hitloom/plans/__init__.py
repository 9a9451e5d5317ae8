"""End-to-end jobs that take paths, write tables and can be safely rerun after an interruption."""
