"""Idempotent batch entry points that take paths and maintain stored tables."""
