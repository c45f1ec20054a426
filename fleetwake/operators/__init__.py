"""DataFrame operators that handle data skew when one vehicle or location dominates the data."""
