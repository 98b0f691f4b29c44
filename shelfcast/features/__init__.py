"""Feature engineering: fitted statistics, encoders and design matrices."""
