"""Statistical models of bike availability. The driver collects only fixed-size parameters."""
