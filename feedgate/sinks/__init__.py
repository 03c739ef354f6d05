"""Delivery sinks: HTTP endpoints, message queues and the console."""
