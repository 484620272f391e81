"""Analytics beyond the daily marts: historical fact trends and data retained only in the raw layers."""
