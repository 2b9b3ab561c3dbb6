"""Models trained on order history: segmentation, scoring, forecasting and recommendations."""
