"""Machine learning jobs: fraud scoring, anomaly scoring, user segmentation and volume forecasting."""
