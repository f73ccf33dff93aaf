"""DataFrame-to-DataFrame steps of the lake.  None of them writes."""
