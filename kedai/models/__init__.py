"""Learned models over the passenger and sales tables, trained with Spark ML."""
