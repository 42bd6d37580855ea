"""Traffic analysis as DataFrame transformations, with no path handling or output writing."""
