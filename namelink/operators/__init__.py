"""DataFrame transformations: parsing, weighting, joining, grouping and reporting."""
