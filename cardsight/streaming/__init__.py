"""Structured Streaming jobs: message streams into feature tables and scores."""
