"""Models trained on trip data. Training and scoring are separate jobs that share a saved model."""
