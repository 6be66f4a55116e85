"""Reusable operators: top-k levels, arg-extremes, gapless numbering, change logs."""
