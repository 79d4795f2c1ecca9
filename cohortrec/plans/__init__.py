"""End-to-end plans: the daily recommendation job and its variants."""
