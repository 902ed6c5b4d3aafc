"""Restartable multi-step jobs that keep the warehouse tables up to date."""
