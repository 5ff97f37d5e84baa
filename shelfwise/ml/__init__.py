"""Models: churn classification, ridge revenue trend and forecast, isolation forest."""
