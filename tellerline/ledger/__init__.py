"""Message validation and settlement: per-type rules, applied to live balances in stream order."""
