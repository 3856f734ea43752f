"""Table operators: DataFrame transformations that write no persistent output."""
