"""Batch jobs. Each takes its input and output locations and returns its results as a DataFrame.

Jobs are idempotent: rerunning with the same ``run_id`` resumes unfinished work and skips completed work.
"""
