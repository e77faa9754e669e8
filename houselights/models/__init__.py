"""Audience models. Features are computed with Spark aggregations, and every model is trained on the cluster."""
