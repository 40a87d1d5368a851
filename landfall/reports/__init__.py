"""Reports on traffic, stays and cities."""
