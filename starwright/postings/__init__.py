"""Job postings pipeline: data cleaning, star schema modelling and AI impact analysis."""
