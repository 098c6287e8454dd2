"""End-to-end jobs that process files or requests, save results and record statuses."""
