"""Forest cover type: tree-based and k-NN classifiers on terrain features, and model interpretation."""
