"""Mart publishing: sorted and keyed stores, and exports for downstream systems."""
