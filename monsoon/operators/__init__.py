"""DataFrame -> DataFrame building blocks, usable on batch and streaming input."""
