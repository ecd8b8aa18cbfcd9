"""End-to-end jobs: each reads its input, runs operators and models, and publishes its output."""
