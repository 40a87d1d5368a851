"""Models for forecasting, imputation, segmentation and anomaly detection."""
