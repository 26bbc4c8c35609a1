"""Serving layer: latest, recent and peak rows, diagnostic tails, reports and dashboards."""
