"""Solar generation models, trained and applied on Spark."""
