"""Customer acquisition cost and lifetime value by marketing channel."""
