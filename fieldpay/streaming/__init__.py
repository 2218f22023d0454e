"""Structured Streaming jobs over ticket versions and trip telemetry."""
