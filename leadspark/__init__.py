"""Customer propensity scoring and campaign prioritisation on Spark."""
