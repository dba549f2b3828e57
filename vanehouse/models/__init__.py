"""Models trained on the stored forecasts and the monitoring history."""
