"""Persistence for intermediate tables, job results and state, always on shared cluster storage."""
