"""Readers for the job's inputs: directories of text, topics and lookups."""
