"""Column expressions: plain functions from columns to columns."""
