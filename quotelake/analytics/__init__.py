"""Market analytics over the stored prices and statements."""
