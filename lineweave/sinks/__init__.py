"""Writers for the catalog's import formats: link CSVs, class tables, ZIP bundles and search pages."""
