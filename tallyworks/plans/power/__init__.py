"""Hourly power load of grid zones: repair, profiles, decomposition and forecasts."""
