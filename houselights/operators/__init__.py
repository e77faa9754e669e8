"""DataFrame-to-DataFrame transformations for the warehouse. None of them performs I/O."""
