"""Iterative algorithms and machine learning models for posts, terms and authors."""
