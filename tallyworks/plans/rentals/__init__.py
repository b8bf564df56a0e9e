"""Bike rental demand, weather effects and fleet sizing."""
