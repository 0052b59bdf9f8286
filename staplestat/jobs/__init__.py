"""Batch jobs that take input and output paths and write tables or documents."""
