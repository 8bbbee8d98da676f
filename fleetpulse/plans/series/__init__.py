"""Per-server time series: alignment, smoothing, anomaly detection and traffic flood analysis."""
