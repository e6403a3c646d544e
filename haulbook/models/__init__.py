"""Models trained on delivery history: tips, low ratings, pay forecasting and courier segmentation."""
