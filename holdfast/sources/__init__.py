"""Read and write tables, JSON documents and scratch data on any file system that Spark supports."""
