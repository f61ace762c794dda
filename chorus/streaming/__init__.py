"""Structured Streaming versions of the load, labelling and trend jobs."""
