"""Serving layer: dashboard panel datasets and post-load summaries."""
