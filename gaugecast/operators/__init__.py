"""DataFrame-to-DataFrame transformations. They are independent of storage paths and process all gauges at once."""
