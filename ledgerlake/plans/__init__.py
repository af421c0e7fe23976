"""Reports, dashboard datasets, analyses and the warehouse load."""
