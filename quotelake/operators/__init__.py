"""DataFrame operators shared across jobs, designed to handle data skew."""
