"""Models trained on reports: regression, scoring, clustering, forecasting and fault signatures."""
