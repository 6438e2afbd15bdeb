"""Warehouse tables and the jobs that load and maintain them."""
