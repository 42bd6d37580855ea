"""Traffic models: profile clustering, scoring, forecasting, interval estimation and imputation."""
