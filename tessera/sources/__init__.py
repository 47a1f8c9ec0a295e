"""Text files in and out, and catalog tables: plain, partitioned and bucketed."""
