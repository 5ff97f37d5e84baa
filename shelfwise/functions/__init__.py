"""Native Column helpers: rounding, ratios, dates, labels and encodings."""
