"""Portfolio models: write-off risk and severity, segmentation, forecasting and anomaly detection."""
