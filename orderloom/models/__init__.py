"""Models trained on orders, reviews and the product catalogue."""
