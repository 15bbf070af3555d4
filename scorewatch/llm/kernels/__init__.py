"""Task-local kernels that process one document or bounded batch. Spark handles data movement."""
