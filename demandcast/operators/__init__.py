"""DataFrame-to-DataFrame operators of the forecast and its surrounding jobs."""
