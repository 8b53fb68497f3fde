"""Batch jobs: each reads its input once and writes its results."""
