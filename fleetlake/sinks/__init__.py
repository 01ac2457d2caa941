"""Writers for the raw zone, hour-partitioned tables, archives, exports and models, and
readers that list only the partitions they need."""
