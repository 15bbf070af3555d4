"""End-to-end jobs that read and write tables and can be restarted after a failure."""
