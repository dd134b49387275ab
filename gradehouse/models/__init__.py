"""Statistical models, forecasts and predictions for planning student support."""
