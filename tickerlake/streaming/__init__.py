"""Structured Streaming jobs that incrementally update tables as provider data arrives."""
