"""Structured Streaming jobs over the hourly views and the warehouse job history."""
