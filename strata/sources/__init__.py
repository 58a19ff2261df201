"""Reading inputs and writing the layered tables."""
