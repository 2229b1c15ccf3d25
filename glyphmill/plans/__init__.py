"""End-to-end jobs that combine operators and read from and write to a workspace."""
