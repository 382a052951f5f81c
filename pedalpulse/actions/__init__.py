"""Analytics for the door action feed of open, close and lock events."""
