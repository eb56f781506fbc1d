"""Shared streaming utilities: query execution and recovery, watermarks and state management."""
