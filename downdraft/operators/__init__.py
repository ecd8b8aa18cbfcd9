"""DataFrame transformations for cleaning, indicators, labels, datasets and reports."""
