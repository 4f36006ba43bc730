"""Business reports on sales, buyers, deliveries, reviews and order changes."""
