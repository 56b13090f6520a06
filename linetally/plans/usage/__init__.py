"""Analyses of network load and of usage by segment, day and client."""
