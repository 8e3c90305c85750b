"""Column expressions: text cleaning, HTTP dates, URLs and paths, listing links, strict JSON checks."""
