"""Rating, network, nearest-neighbour and prediction models fitted on full seasons."""
