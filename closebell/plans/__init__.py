"""Batch jobs that modify a store and record an audit log of their runs."""
