"""A/B tests of pages and campaigns, for any number of experiments at once."""
