"""Column functions and per-page helpers: parsing rules, the HTML card parser, address keys."""
