"""Unoptimized reference implementations and helpers for comparing results against them."""
