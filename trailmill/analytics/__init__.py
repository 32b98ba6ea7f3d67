"""Analytics over the store's tables, implemented as DataFrame transformations."""
