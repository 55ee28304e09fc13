"""Next-token training sets, data-parallel training and text generation on Apache Spark."""

__version__ = "0.1.0"
