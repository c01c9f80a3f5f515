"""Idempotent batch jobs that load data from one warehouse layer into the next."""
