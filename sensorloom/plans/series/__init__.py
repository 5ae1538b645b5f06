"""Per-sensor time series analysis: resampling, distributions, trends and anomalies."""
