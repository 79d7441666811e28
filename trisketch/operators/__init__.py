"""DataFrame-to-DataFrame operators for graphs and item frequencies."""
