"""PII detection and masking, using fixed patterns and a trained model for the cases they miss."""
