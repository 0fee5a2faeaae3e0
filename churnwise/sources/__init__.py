"""Readers and writers: raw deliveries, partitioned tables, text tables, exports, catalog."""
