"""Structured Streaming jobs for the live feed and incoming CSV files.

Each job stores its checkpoint and output tables under ``out_dir``. Restarting it with the same directory
resumes from the checkpoint without data loss or duplicates.
"""
