"""Column expressions: text, numbers, JSON, time, the game clock and scoring rules."""
