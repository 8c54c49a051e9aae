"""Feature matrices, classifiers, tuning and evaluation on Spark MLlib."""
