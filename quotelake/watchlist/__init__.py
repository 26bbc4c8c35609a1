"""Watchlist management: tracked stocks, sync scheduling, and updates from requests and loads."""
