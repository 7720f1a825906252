"""Graph and linked-data operators: DataFrame in, DataFrame out."""
