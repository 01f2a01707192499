"""Feature engineering that builds the model feature table from the appointment feed."""
