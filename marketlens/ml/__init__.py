"""Model-ready tables and ``pyspark.ml`` training, selection and evaluation, per market."""
