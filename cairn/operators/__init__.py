"""DataFrame operators: relational building blocks, clustering, regression and sinks."""
