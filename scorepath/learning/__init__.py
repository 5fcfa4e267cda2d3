"""Models trained on ratings, reviews, trips and matches. Held-out rows never influence training."""
