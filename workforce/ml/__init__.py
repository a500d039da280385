"""Feature encoding, forest training, evaluation, saved artifacts and scoring."""
