"""Models trained on the rate history: forecasting, volatility, quote error detection and tick anomaly detection."""
