"""Movie ratings: data loading, movie and genre rankings, and recommendations."""
