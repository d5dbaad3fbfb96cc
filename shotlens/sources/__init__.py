"""Readers of the shop-floor tables and idempotent sinks of the zones."""
