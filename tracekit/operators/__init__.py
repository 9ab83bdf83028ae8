"""DataFrame-in, DataFrame-out transformations of traces, exports and series."""
