"""Credit-risk features, proxy labels, models and scores from retail transactions, built on PySpark."""
