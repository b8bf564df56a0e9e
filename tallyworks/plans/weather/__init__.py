"""Star schema for hourly city weather, loaded from weather API responses in the landing zone."""
