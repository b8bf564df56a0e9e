"""Evaluate how well a lead scoring model prioritizes deals for the sales team."""
