"""Graph analyses of orders, products and sellers."""
