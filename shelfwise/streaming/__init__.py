"""Structured Streaming versions of the incremental jobs.

All jobs read files as they land, keep progress and state in a checkpoint
folder and can be stopped and restarted without losing or repeating rows.
Sources are a folder (or glob) plus an optional file-name pattern, so a job
can follow one table among others in a shared landing folder.
"""
