"""Distributed training of churn classifiers and Cox models."""
