"""Retail customer data: cleaning, spend aggregation and entity resolution."""
