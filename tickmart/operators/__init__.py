"""Generic operators for keyed series, designed to stay parallel under heavy key skew."""
