"""Models trained on the corpus and on user questions."""
