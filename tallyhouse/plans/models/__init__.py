"""Jobs that model account behaviour: prediction, clustering, forecasting and anomaly detection."""
