"""Data lake layers: raw bronze, validated silver, and the marts built from silver."""
