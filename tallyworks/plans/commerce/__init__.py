"""Online shop: cleaning of its four tables, and product, customer and period analyses."""
