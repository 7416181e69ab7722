"""Durable storage for intermediate and final results that must survive executor loss and restarts."""
