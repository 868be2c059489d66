"""Incremental and streaming maintenance of purchase, RFM, revenue and engagement tables."""
