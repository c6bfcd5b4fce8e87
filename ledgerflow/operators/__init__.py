"""Reusable distributed operators built from DataFrame steps."""
