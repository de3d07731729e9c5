"""Model definitions and their distributed training, scoring, tuning and storage."""
