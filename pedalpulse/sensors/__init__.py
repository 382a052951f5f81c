"""Analytics for vending machine door and temperature readings."""
