"""Proportional-hazards models (Cox 1972) for a table with `duration`, `event` and numeric covariates.

- `likelihood` and `efron` aggregate the partial likelihood and its derivatives over distributed rows.
- `unpenalized` fits the standard model, with standard errors and significance tests.
- `elastic_net` computes regularization paths and cross-validates them.
"""
