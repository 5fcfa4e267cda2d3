"""Match statistics: player and team scores and rankings."""
