"""Revenue, discount, plan change and cohort analytics for a subscription service."""
