"""Declarative star schemas, and the loads, queries and checks derived from them."""
