"""Sales models: training, forecasting, what-if analysis and model selection."""
