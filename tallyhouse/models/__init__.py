"""Baseline models on Spark MLlib. Every fitted model has ``predict(df, name)``, which adds a column."""
