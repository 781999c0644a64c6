"""Analytics beyond the six marts: segmentation, seasonality, trade flows, estimates and models."""
