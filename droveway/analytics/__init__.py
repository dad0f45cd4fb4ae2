"""Audits, flow statistics, contact tracing and models built on the permits and the registry."""
