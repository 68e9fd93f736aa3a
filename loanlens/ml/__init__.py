"""Custom `pyspark.ml` stages that can be combined with MLlib stages in a standard `Pipeline`."""
