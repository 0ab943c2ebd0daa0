"""DataFrame transforms that build the silver, gold and serving layers from raw documents."""
