"""DataFrame transformations, organised into one module per topic."""
