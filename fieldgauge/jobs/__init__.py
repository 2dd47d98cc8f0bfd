"""End-to-end jobs that read input, transform it, and write the results to storage."""
