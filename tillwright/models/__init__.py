"""Models trained on sales and telemetry data."""
