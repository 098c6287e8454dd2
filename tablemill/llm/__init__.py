"""Turn crawled pages and raw documents into training data for language models.

This subpackage is optional: nothing else in the library imports it.
"""
