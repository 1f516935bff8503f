"""Structured Streaming jobs: landing feeds exactly once, strict pairing within an
arrival window, and daily value totals with late lines set aside."""
