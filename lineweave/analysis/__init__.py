"""Reports for rule authors and catalog maintainers."""
