"""Warehouse analytics: sales reports, customer behaviour and basket analysis."""
