"""Operators that prepare web text for training language models, each as one Spark job."""
