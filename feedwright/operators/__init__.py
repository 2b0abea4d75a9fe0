"""Reusable DataFrame operators; the retail pipeline in ``feedwright.plans`` is one configuration."""
