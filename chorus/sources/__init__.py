"""Inputs and outputs: stored tables, channel CSV exports, the feedback store."""
