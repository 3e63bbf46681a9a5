"""Models trained on names, human labels and the corpus."""
