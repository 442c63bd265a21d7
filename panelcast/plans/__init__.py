"""End-to-end batch jobs that read paths, run operators and models, and write results."""
