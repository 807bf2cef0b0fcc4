"""Model preparation, training, evaluation and selection with Spark MLlib."""
