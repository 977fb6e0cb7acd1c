"""End-to-end jobs: each reads one layer, then writes, validates and atomically publishes the next."""
