"""General-purpose, domain-independent DataFrame transformations.

Any key may be heavily skewed, so operators aggregate before shuffling and apply window functions
only to groups of bounded size.
"""
