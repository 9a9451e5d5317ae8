"""Spark ML models for requests and sessions."""
