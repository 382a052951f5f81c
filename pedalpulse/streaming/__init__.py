"""Shared streaming utilities: restartable sinks, job supervision and replay of deliveries."""
