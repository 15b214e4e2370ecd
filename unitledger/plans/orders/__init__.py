"""Order extract: explode queued lines into one row per unit sold and refresh those rows until the line closes."""
