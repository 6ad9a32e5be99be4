"""Models trained on the star schema: clusters, repeat purchases, forecasts and recommendations."""
