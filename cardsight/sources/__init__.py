"""Readers and writers: raw tables, message payloads, the feature store and exports."""
