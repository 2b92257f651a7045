"""Column expressions for the site's value formats, its URLs and geospatial calculations."""
