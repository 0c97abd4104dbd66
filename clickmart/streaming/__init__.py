"""Structured Streaming jobs over the ad-click log.

Every job reads the log as a stream, processes each micro-batch with the
same DataFrame operators as the batch reports, and keeps its results in
keyed stores that a re-run batch overwrites rather than adds to, so a job
can be stopped after any batch and restarted from its checkpoint.
"""
