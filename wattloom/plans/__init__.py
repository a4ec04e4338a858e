"""Batch jobs that compose operators and manage outputs, quarantined records and restarts."""
