"""Read and write tables on any Hadoop-compatible file system."""
