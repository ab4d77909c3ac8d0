"""Structured Streaming jobs that consume the feed of play events.

Each run processes all available data and then stops. Rerunning with the same ``out_dir`` resumes
from the checkpoint, so jobs can be scheduled or restarted after a failure. ``files_per_batch`` limits
the micro-batch size and does not affect results. See :mod:`tunefold.plans` for the other arguments.
"""
