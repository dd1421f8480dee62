"""End-to-end batch jobs that read inputs, write tables and return what they wrote."""
