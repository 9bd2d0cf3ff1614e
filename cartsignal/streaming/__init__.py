"""Structured Streaming versions of the running action counts and the dedupe."""
