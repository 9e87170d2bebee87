"""Models for seasonality, forecasting, clustering and classification."""
