"""Domain logic as DataFrame transformations, independent of input and output paths."""
