"""Training and evaluation of price direction models."""
