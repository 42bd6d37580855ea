"""Structured Streaming jobs that incrementally update tables as fetches arrive.

Corrections can arrive years late, so the streams use no watermarks and never drop late data.
State grows with the number of distinct keys, not with how often they are fetched. Each job stores
its checkpoint and tables in its own ``job_dir`` and resumes from there on restart.
"""
