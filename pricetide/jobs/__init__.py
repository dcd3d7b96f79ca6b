"""Batch jobs that write to a warehouse.

Every job is idempotent: rerunning it, even after an interruption at any point, produces the
same state. Errors always propagate, so a failed write fails the job.
"""
