"""Layered warehouse tables, each written to storage and then validated with data tests."""
