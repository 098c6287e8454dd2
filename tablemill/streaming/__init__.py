"""Materialized results that Structured Streaming updates as rows and files arrive."""
