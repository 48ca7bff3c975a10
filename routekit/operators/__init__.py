"""DataFrame-to-DataFrame operators of the route report and its analyses."""
