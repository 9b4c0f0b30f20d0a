"""Machine learning and pattern mining on traffic, order and web logs."""
