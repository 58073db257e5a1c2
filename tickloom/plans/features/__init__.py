"""Feature queries for bars, labels and trade flow."""
