"""Structured Streaming jobs: ingest, registrations, features and greetings."""
