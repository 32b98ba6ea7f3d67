"""Column expressions for text, time, geography and the steps between track points."""
