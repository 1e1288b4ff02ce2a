"""Streaming and incremental jobs over the sales feed."""
