"""Publish analysis results as files and serve them to a dashboard."""
