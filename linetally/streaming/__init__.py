"""Structured Streaming jobs that incrementally update result tables as records arrive.

Late data is always accepted, so there are no watermarks. The final tables do not depend on arrival
order, micro-batch boundaries or restarts.
"""
