"""Data quality: checks reported on every run, and audits of how each layer transformed the source order lines."""
