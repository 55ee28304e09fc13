"""Matrix operations that Spark tasks run on their partitions."""
