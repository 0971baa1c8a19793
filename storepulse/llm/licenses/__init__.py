"""License notice detection using a trained paragraph classifier and template verification."""
