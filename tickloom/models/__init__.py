"""Training and scoring of forecasting models. Samples stay on the executors; only weights are transferred."""
