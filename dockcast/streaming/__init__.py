"""Structured Streaming jobs: producers, consumers and the application that runs them."""
