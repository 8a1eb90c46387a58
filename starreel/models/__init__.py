"""Models that impute missing catalog values, forecast catalog growth and cluster markets."""
