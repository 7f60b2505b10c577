"""Column helpers: text cleaning, day parsing, zone-free time arithmetic, reply parsing."""
