"""Statistical labor and demand models. Spark aggregates the data; only parameters are collected."""
