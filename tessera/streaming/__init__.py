"""Structured Streaming and incremental (mergeable-state) versions of the feature jobs."""
