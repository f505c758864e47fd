"""Pure DataFrame transformations for each layer, with no I/O."""
