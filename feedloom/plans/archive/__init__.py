"""Read and maintain the unified table."""
