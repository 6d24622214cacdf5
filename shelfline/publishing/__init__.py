"""Descriptions and storefront listings for clean products, with pluggable remote clients."""
